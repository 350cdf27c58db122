WITH months AS (SELECT * FROM $scan_monthly_union WHERE source_month <> '2026-01'),
copies AS (
    SELECT *, count(*) AS copies
    FROM (FROM months UNION ALL SELECT * REPLACE ('total' AS source_month) FROM months)
    GROUP BY ALL
),
counts AS (
    SELECT source_month,
           sum(copies)::BIGINT AS all_rows,
           count(*) AS distinct_rows,
           (sum(copies) FILTER (
               fare_amount > 0 AND total_amount > 0 AND passenger_count > 0 AND tip_amount >= 0
               AND NOT isnan(fare_amount + total_amount + passenger_count + tip_amount)
               AND tpep_dropoff_datetime > tpep_pickup_datetime
               AND trip_distance BETWEEN 0.1 AND 100
               AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
           ))::BIGINT AS kept
    FROM copies
    GROUP BY ALL
),
widths AS (
    SELECT coalesce(source_month, 'total') AS source_month,
           count(DISTINCT column_name)::INT AS column_count
    FROM $schema_drift AS drift
    WHERE present AND drift.source_month <> '2026-01'
    GROUP BY ROLLUP (drift.source_month)
)
SELECT source_month,
       coalesce(all_rows, 0) AS row_count,
       column_count,
       coalesce(all_rows - distinct_rows, 0) AS duplicate_rows,
       coalesce(kept, 0) AS kept_rows,
       row_count - kept_rows AS removed_rows,
       ((20000 * kept_rows + all_rows) // (2 * all_rows) * 0.01)::DECIMAL(5, 2) AS kept_pct,
       ((20000 * removed_rows + all_rows) // (2 * all_rows) * 0.01)::DECIMAL(5, 2) AS removed_pct
FROM widths
LEFT JOIN counts USING (source_month)
