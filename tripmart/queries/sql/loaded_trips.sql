-- The landed files as the raw table holds them, without the time of the load.
SELECT vendorid::BIGINT AS vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       round(passenger_count)::BIGINT AS passenger_count, trip_distance,
       round(ratecodeid)::BIGINT AS ratecodeid, store_and_fwd_flag, pulocationid, dolocationid,
       payment_type,
       COLUMNS('amount|extra|tax|surcharge|fee')::VARCHAR::DECIMAL(12, 2),
       'tripdata_' || replace(source_month, '-', '_') || '.parquet' AS source_file
FROM $scan_monthly_union
