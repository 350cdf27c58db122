WITH tidy AS (
    SELECT tpep_pickup_datetime AS pickup,
           tpep_dropoff_datetime AS dropoff,
           date_diff('microsecond', pickup, dropoff) // 1000000 AS seconds,
           if(isfinite(trip_distance), trip_distance, NULL) AS miles,
           if(isfinite(passenger_count), passenger_count, NULL) AS passengers,
           TRY_CAST(COLUMNS('amount|extra|tax|surcharge|fee')::VARCHAR AS DECIMAL(30, 2))
    FROM $scan_monthly_union
    WHERE source_month <> '2026-01'
),
gaps AS (
    SELECT *, total_amount - list_sum([
               0, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
               congestion_surcharge, airport_fee, cbd_congestion_fee
           ]) AS gap
    FROM tidy
),
counts AS (
    SELECT count(*) AS all_rows, [
        ('negative fare', count(*) FILTER (fare_amount < 0)),
        ('negative total', count(*) FILTER (total_amount < 0)),
        ('negative tip', count(*) FILTER (tip_amount < 0)),
        ('zero total', count(*) FILTER (total_amount = 0)),
        ('total differs from its components', count(*) FILTER (abs(gap) > 0.01)),
        ('gap equals congestion_surcharge',
         count(*) FILTER (abs(gap) > 0.01 AND congestion_surcharge IN (gap, -gap))),
        ('gap equals extra', count(*) FILTER (abs(gap) > 0.01 AND extra IN (gap, -gap))),
        ('zero distance', count(*) FILTER (miles = 0)),
        ('distance above 100 miles', count(*) FILTER (miles > 100)),
        ('distance above 1000 miles', count(*) FILTER (miles > 1000)),
        ('pickup at or after dropoff', count(*) FILTER (pickup >= dropoff)),
        ('duration of zero or less', count(*) FILTER (seconds <= 0)),
        ('duration above 24 hours', count(*) FILTER (seconds > 86400)),
        ('zero passengers', count(*) FILTER (passengers = 0)),
        ('passengers missing', count(*) FILTER (passengers IS NULL)),
        ('speed above 100 mph',
         count(*) FILTER (seconds > 0 AND 36 * miles > seconds)),
        ('pickup outside the period',
         count(*) FILTER (pickup::DATE NOT BETWEEN '2024-01-01' AND '2025-01-31'))
    ] AS rules
    FROM gaps
)
SELECT rule_no::INT AS rule_no,
       rule[1] AS rule_name,
       rule[2] AS row_count,
       ((20000 * row_count + all_rows) // nullif(2 * all_rows, 0) * 0.01)::DECIMAL(5, 2) AS row_pct
FROM (SELECT all_rows, generate_subscripts(rules, 1) AS rule_no, unnest(rules) AS rule FROM counts)
