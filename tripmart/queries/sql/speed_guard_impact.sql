SELECT pickup_hour,
       count(*) AS trip_count,
       count(*) FILTER (avg_speed_mph <= 100) AS kept_trips,
       count(*) FILTER (avg_speed_mph > 100 OR avg_speed_mph IS NULL) AS dropped_trips,
       avg(avg_speed_mph) AS avg_speed_before,
       avg(avg_speed_mph) FILTER (avg_speed_mph <= 100) AS avg_speed_after
FROM $trip_metrics
GROUP BY ALL
