SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       airport_fee, cbd_congestion_fee, hail_channel, source_month
FROM (
    SELECT *, '2024-01' AS source_month FROM tripdata_2024_01
    UNION ALL BY NAME SELECT *, '2024-07' AS source_month FROM tripdata_2024_07
    UNION ALL BY NAME SELECT *, '2025-01' AS source_month FROM tripdata_2025_01
    UNION ALL BY NAME SELECT *, '2026-01' AS source_month FROM tripdata_2026_01
)
