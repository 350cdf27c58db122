SELECT count(*) AS trip_count,
       sum(total_amount)::DECIMAL(22, 2) AS total_revenue,
       avg(total_amount::DOUBLE) AS avg_revenue,
       avg(trip_distance) AS avg_distance,
       sum(trip_distance) AS total_distance,
       avg(trip_duration_minutes::DOUBLE) AS avg_duration_minutes,
       avg(avg_speed_mph) AS avg_speed_mph,
       avg(passenger_count) AS avg_passengers
FROM $trip_metrics
