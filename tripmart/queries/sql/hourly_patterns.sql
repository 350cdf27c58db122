SELECT pickup_hour,
       count(*) AS trip_count,
       round(avg(trip_distance), 2) AS avg_distance,
       (((sum(total_amount) * 100)::BIGINT + 50 * count(*)) // (100 * count(*)))::DECIMAL(12, 0)
           AS avg_revenue,
       round(60 * sum(trip_distance) / nullif(sum(trip_duration_minutes), 0), 2) AS avg_speed
FROM $trip_metrics
GROUP BY ALL
