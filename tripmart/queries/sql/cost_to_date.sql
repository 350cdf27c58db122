SELECT month,
       credits::DECIMAL(28, 9) AS credits,
       (3 * credits)::DECIMAL(22, 2) AS cost_usd,
       (3 * sum(credits) OVER (ORDER BY month))::DECIMAL(22, 2) AS cost_to_date_usd
FROM (
    SELECT date_trunc('month', start_time)::DATE AS month, sum(credits_used) AS credits
    FROM warehouse_metering
    GROUP BY ALL
)
