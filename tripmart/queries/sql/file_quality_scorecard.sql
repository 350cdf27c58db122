WITH dated AS (
    SELECT *,
           nullif(regexp_extract(source_file, '(\d{4}-(0[1-9]|1[0-2]))\.parquet\z', 1), '')
               AS file_month,
           strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month
    FROM $judged_trips
),
mismatches AS (SELECT source_file, count(*) AS mismatches FROM $total_mismatches GROUP BY ALL),
originals AS (
    SELECT source_file, count(*) AS originals
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM raw_trips)
    GROUP BY ALL
)
SELECT source_file,
       file_month,
       count(*) AS row_count,
       count(*) FILTER (is_clean) AS clean_rows,
       count(*) FILTER (pickup_month < file_month) AS late_rows,
       count(*) FILTER (pickup_month > file_month) AS early_rows,
       count(*) - count(passenger_count) AS null_passenger_rows,
       coalesce(max(mismatches), 0) AS mismatch_rows,
       count(*) - max(originals) AS duplicate_rows,
       max(loaded_at) AS last_loaded_at
FROM dated
JOIN originals USING (source_file)
LEFT JOIN mismatches USING (source_file)
GROUP BY ALL
