SELECT side, location_id, count(*) AS trip_count
FROM (
    SELECT unnest(['pickup', 'dropoff']) AS side,
           unnest([pu_location_id, do_location_id]) AS location_id
    FROM $clean_trips
)
ANTI JOIN taxi_zones ON locationid = location_id
GROUP BY ALL
