SELECT pu_location_id,
       do_location_id,
       count(*) AS trip_count,
       list_sort(list(trip_duration_minutes::DOUBLE))[(count(*) + 1) // 2] AS p50_minutes,
       list_sort(list(trip_duration_minutes::DOUBLE))[(9 * count(*) + 9) // 10] AS p90_minutes
FROM $trip_metrics
GROUP BY ALL
