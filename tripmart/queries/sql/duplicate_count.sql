WITH counts AS (
    SELECT (SELECT count(*) FROM raw_trips) AS total_rows, count(*) AS distinct_rows
    FROM $stream_drop_duplicates
)
SELECT *,
       total_rows - distinct_rows AS duplicate_rows,
       ((20000 * duplicate_rows + total_rows) // nullif(2 * total_rows, 0) * 0.01)::DECIMAL(5, 2)
           AS duplicate_pct
FROM counts
