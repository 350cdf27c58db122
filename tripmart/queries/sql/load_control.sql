SELECT count(*) AS lignes_inserees,
       count(passenger_count) FILTER (
           fare_amount > 0 AND total_amount > 0 AND trip_distance > 0 AND NOT isnan(trip_distance)
           AND tpep_dropoff_datetime > tpep_pickup_datetime
       ) AS propres_attendues,
       count(*) - count(loaded_at) AS unstamped_rows
FROM raw_trips
