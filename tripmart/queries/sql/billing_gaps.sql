-- Every raw row with its total minus its components.
SELECT *, (total_amount - list_sum([
           0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
           congestion_surcharge, airport_fee, cbd_congestion_fee
       ]))::DECIMAL(14, 2) AS gap
FROM raw_trips
