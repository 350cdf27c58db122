WITH counts AS (
    SELECT pu_location_id,
           if(isodow(pickup_datetime) > 5, 'Weekend', 'Weekday') AS day_type,
           hour(pickup_datetime)::INT AS pickup_hour,
           count(*) AS trip_count
    FROM $clean_trips
    GROUP BY ALL
)
SELECT pu_location_id,
       day_type,
       (row_number() OVER (zone_day ORDER BY trip_count DESC, pickup_hour))::INT AS position,
       pickup_hour,
       trip_count,
       trip_count / sum(trip_count) OVER zone_day AS trip_share
FROM counts
WINDOW zone_day AS (PARTITION BY pu_location_id, day_type)
QUALIFY position <= 3
