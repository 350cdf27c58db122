SELECT pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, trip_distance,
       payment_type, fare_amount, tip_amount, total_amount,
       origin.borough AS pu_borough, origin.zone AS pu_zone, origin.service_zone AS pu_service_zone,
       target.borough AS do_borough, target.zone AS do_zone, target.service_zone AS do_service_zone
FROM $clean_trips
LEFT JOIN taxi_zones AS origin ON origin.locationid = pu_location_id
LEFT JOIN taxi_zones AS target ON target.locationid = do_location_id
