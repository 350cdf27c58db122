SELECT *,
       date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) // 1000000 / 60
           AS trip_duration_min,
       if(trip_duration_min > 0, trip_distance / (trip_duration_min / 60), NULL) AS avg_speed_mph,
       if(fare_amount > 0, 100 * tip_amount / fare_amount, NULL)::DOUBLE AS tip_pct,
       hour(tpep_pickup_datetime)::INT AS pickup_hour,
       isodow(tpep_pickup_datetime)::INT AS pickup_dow
FROM raw_trips
