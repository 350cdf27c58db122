SELECT pu_location_id,
       do_location_id,
       any_value(origin.zone) AS pu_zone,
       any_value(target.zone) AS do_zone,
       count(*) AS trip_count,
       sum(total_amount)::DECIMAL(22, 2) AS total_revenue,
       avg(trip_distance) AS avg_distance,
       avg(trip_duration_minutes::DOUBLE) AS avg_duration_minutes,
       count(*) / sum(count(*)) OVER (PARTITION BY pu_location_id) AS origin_share
FROM $trip_metrics
LEFT JOIN taxi_zones AS origin ON origin.locationid = pu_location_id
LEFT JOIN taxi_zones AS target ON target.locationid = do_location_id
GROUP BY pu_location_id, do_location_id
