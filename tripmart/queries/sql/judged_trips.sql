-- Every raw row with the verdict of each cleaning rule.
SELECT *, ok_amounts AND ok_distance AND ok_chronology AND ok_duration AND ok_rate_code
          AND ok_zones AND ok_period AS is_clean
FROM (
    SELECT *,
           coalesce(fare_amount > 0 AND total_amount > 0 AND tip_amount >= 0, false) AS ok_amounts,
           coalesce(0 < trip_distance AND trip_distance < 100, false) AS ok_distance,
           coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) AS ok_chronology,
           coalesce(date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) <= 300, false)
               AS ok_duration,
           coalesce(ratecodeid IN (1, 2, 3, 4, 5, 6, 99), true) AS ok_rate_code,
           pulocationid IS NOT NULL AND dolocationid IS NOT NULL AS ok_zones,
           coalesce(year(tpep_pickup_datetime) IN (2024, 2025), false) AS ok_period
    FROM raw_trips
)
