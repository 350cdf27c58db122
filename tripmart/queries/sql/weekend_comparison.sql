SELECT if(isodow(pickup_datetime) > 5, 'Weekend', 'Weekday') AS day_type,
       count(*) AS trip_count,
       avg(trip_distance) AS avg_distance,
       avg(total_amount::DOUBLE) AS avg_revenue
FROM $clean_trips
GROUP BY ALL
