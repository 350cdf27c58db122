SELECT 'hour' AS dimension, hour(tpep_pickup_datetime)::INT AS bucket, count(*) AS row_count
FROM raw_trips
GROUP BY ALL
UNION ALL
SELECT 'weekday', isodow(tpep_pickup_datetime)::INT, count(*)
FROM raw_trips
GROUP BY ALL
