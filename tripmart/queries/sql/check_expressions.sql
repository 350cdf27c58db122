SELECT 'fare_amount' AS column_name, * FROM raw_trips WHERE fare_amount < 0
UNION ALL SELECT 'total_amount', * FROM raw_trips WHERE total_amount < 0
UNION ALL SELECT 'trip_distance', * FROM raw_trips WHERE trip_distance < 0
UNION ALL
SELECT 'tpep_dropoff_datetime', * FROM raw_trips WHERE tpep_dropoff_datetime <= tpep_pickup_datetime
