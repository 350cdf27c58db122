SELECT 'tpep_pickup_datetime' AS column_name, * FROM raw_trips WHERE tpep_pickup_datetime IS NULL
UNION ALL SELECT 'pulocationid', * FROM raw_trips WHERE pulocationid IS NULL
UNION ALL SELECT 'dolocationid', * FROM raw_trips WHERE dolocationid IS NULL
