WITH trips AS $clean_trips,
totals AS (
    SELECT count(*) AS trips,
           sum(total_amount)::DECIMAL(22, 2) AS revenue,
           count(DISTINCT pickup_datetime::DATE) AS days,
           count(DISTINCT hour(pickup_datetime)) AS hours,
           count(DISTINCT pu_location_id) AS zones
    FROM trips
)
SELECT unnest(['staging', 'metrics', 'daily', 'hourly', 'zone']) AS layer,
       unnest([trips, trips, days, hours, zones]) AS row_count,
       trips AS trip_count,
       unnest([revenue, revenue, revenue, NULL, revenue]) AS total_revenue
FROM totals
