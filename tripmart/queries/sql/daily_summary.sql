SELECT pickup_datetime::DATE AS trip_date,
       count(*) AS trip_count,
       round(avg(trip_distance), 2) AS avg_distance,
       sum(total_amount)::DECIMAL(22, 2) AS total_revenue,
       (((sum(total_amount) * 200)::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(12, 2)
           AS avg_revenue_per_trip,
       (((sum(tip_amount) * 200)::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(12, 2)
           AS avg_tip
FROM $clean_trips
GROUP BY ALL
