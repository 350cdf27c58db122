SELECT '2024-01' AS source_month, count(*) AS row_count FROM tripdata_2024_01
UNION ALL SELECT '2024-07', count(*) FROM tripdata_2024_07
UNION ALL SELECT '2025-01', count(*) FROM tripdata_2025_01
UNION ALL SELECT '2026-01', count(*) FROM tripdata_2026_01
UNION ALL SELECT 'total', count(*) FROM $scan_monthly_union
