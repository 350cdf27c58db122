SELECT pu_location_id, borough, zone, service_zone, totals.* EXCLUDE (pu_location_id)
FROM (
    SELECT pu_location_id,
           count(*) AS total_trips,
           round(avg(trip_distance), 2) AS avg_distance,
           (((sum(total_amount) * 200)::BIGINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(12, 2)
               AS avg_revenue,
           sum(total_amount)::DECIMAL(22, 2) AS total_revenue
    FROM $clean_trips
    GROUP BY ALL
) AS totals
LEFT JOIN taxi_zones ON locationid = pu_location_id
