SELECT date_trunc('hour', pickup_datetime) AS hour_start,
       pu_location_id,
       pu_borough AS borough,
       pu_zone AS zone,
       count(*) AS trip_count,
       sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM $fact_trips
GROUP BY ALL
