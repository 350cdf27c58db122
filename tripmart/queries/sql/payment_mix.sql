SELECT (row_number() OVER (ORDER BY count(*) DESC, payment_type NULLS LAST))::INT AS position,
       payment_type,
       count(*) AS trip_count,
       count(*) / sum(count(*)) OVER () AS trip_share,
       avg(100 * tip_amount::DOUBLE / fare_amount) FILTER (payment_type = 1) AS avg_tip_pct
FROM $clean_trips
GROUP BY payment_type
