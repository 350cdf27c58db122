WITH counts AS (
    SELECT unnest([
               'tariff missing', 'tariff unknown', 'passengers missing', 'zero passengers',
               'not charged or disputed'
           ]) AS flaw,
           unnest([
               count(*) - count(ratecodeid),
               count(*) FILTER (ratecodeid = 99),
               count(*) - count(passenger_count),
               count(*) FILTER (passenger_count = 0),
               count(*) FILTER (payment_type IN (3, 4))
           ]) AS trip_count,
           count(*) AS all_trips
    FROM $judged_trips
    WHERE is_clean
)
SELECT flaw,
       trip_count,
       ((20000 * trip_count + all_trips) // nullif(2 * all_trips, 0) * 0.01)::DECIMAL(5, 2)
           AS trip_pct
FROM counts
