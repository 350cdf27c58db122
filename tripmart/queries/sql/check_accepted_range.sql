WITH trips AS $trip_metrics
SELECT column_name, severity, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
       trip_distance, value
FROM (
    SELECT *, 'avg_speed_mph' AS column_name, 'warn' AS severity, avg_speed_mph AS value
    FROM trips WHERE avg_speed_mph NOT BETWEEN 0 AND 100
    UNION ALL
    SELECT *, 'trip_duration_minutes', 'error', trip_duration_minutes
    FROM trips WHERE trip_duration_minutes <= 0
    UNION ALL
    SELECT *, 'tip_percentage', 'error', tip_percentage FROM trips WHERE tip_percentage < 0
)
