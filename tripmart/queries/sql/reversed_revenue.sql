SELECT strftime(pickup_datetime, '%Y-%m') AS year_month,
       count(*) AS trip_count,
       sum(total_amount)::DECIMAL(22, 2) AS total_revenue,
       count(*) FILTER (is_reversed) AS reversed_trips,
       coalesce(sum(total_amount) FILTER (is_reversed), 0)::DECIMAL(22, 2) AS reversed_revenue
FROM (
    SELECT *, EXISTS (
        FROM raw_trips AS back
        WHERE back.total_amount < 0 AND back.fare_amount = -trip.fare_amount
          AND vendorid = vendor_id
          AND tpep_pickup_datetime = pickup_datetime AND tpep_dropoff_datetime = dropoff_datetime
          AND pulocationid = pu_location_id AND dolocationid = do_location_id
    ) AS is_reversed
    FROM $clean_trips AS trip
)
GROUP BY ALL
