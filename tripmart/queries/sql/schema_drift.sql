WITH found AS (
    SELECT '2024-01' AS source_month, column_name, column_type FROM (DESCRIBE tripdata_2024_01)
    UNION ALL SELECT '2024-07', column_name, column_type FROM (DESCRIBE tripdata_2024_07)
    UNION ALL SELECT '2025-01', column_name, column_type FROM (DESCRIBE tripdata_2025_01)
    UNION ALL SELECT '2026-01', column_name, column_type FROM (DESCRIBE tripdata_2026_01)
),
wanted AS (
    SELECT unnest(['2024-01', '2024-07', '2025-01', '2026-01']) AS source_month,
           column_name,
           count(*) < 4 AS drifted
    FROM found
    GROUP BY column_name
)
SELECT source_month,
       column_name,
       column_type IS NOT NULL AS present,
       CASE column_type WHEN 'INTEGER' THEN 'int'
                        WHEN 'VARCHAR' THEN 'string'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(column_type) END AS data_type,
       (count(column_type) OVER (PARTITION BY source_month))::INT AS column_count,
       drifted
FROM wanted
LEFT JOIN found USING (source_month, column_name)
