WITH counts AS (
    SELECT count(*) AS all_rows, count(COLUMNS(* EXCLUDE (source_file, loaded_at))) FROM raw_trips
)
SELECT column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(column_type) END AS data_type,
       all_rows - filled AS null_count,
       ((20000 * null_count + all_rows) // nullif(2 * all_rows, 0) * 0.01)::DECIMAL(5, 2)
           AS null_pct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (all_rows)) INTO NAME column_name VALUE filled)
JOIN (DESCRIBE raw_trips) USING (column_name)
