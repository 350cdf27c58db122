SELECT *,
       CASE WHEN trip_distance > 10 THEN 'Very Long'
            WHEN trip_distance > 5 THEN 'Long'
            WHEN trip_distance > 1 THEN 'Medium'
            ELSE 'Short' END AS distance_category,
       CASE WHEN hour(tpep_pickup_datetime) >= 20 THEN 'Evening'
            WHEN hour(tpep_pickup_datetime) >= 16 THEN 'Evening Rush'
            WHEN hour(tpep_pickup_datetime) >= 10 THEN 'Daytime'
            WHEN hour(tpep_pickup_datetime) >= 6 THEN 'Morning Rush'
            ELSE 'Night' END AS time_period,
       if(isodow(tpep_pickup_datetime) > 5, 'Weekend', 'Weekday') AS day_type
FROM raw_trips
WHERE fare_amount > 0 AND total_amount > 0 AND passenger_count > 0 AND tip_amount >= 0
  AND tpep_dropoff_datetime > tpep_pickup_datetime AND trip_distance BETWEEN 0.1 AND 100
  AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
