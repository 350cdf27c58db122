WITH counts AS (
    SELECT (SELECT count(*) FROM raw_trips) AS row_count, count(*) AS kept_rows
    FROM $strict_clean_trips
)
SELECT *,
       row_count - kept_rows AS removed_rows,
       ((20000 * kept_rows + row_count) // nullif(2 * row_count, 0) * 0.01)::DECIMAL(5, 2)
           AS kept_pct,
       ((20000 * removed_rows + row_count) // nullif(2 * row_count, 0) * 0.01)::DECIMAL(5, 2)
           AS removed_pct
FROM counts
