SELECT DATE '2026-02-01' AS month,
       sum(credits_used)::DECIMAL(22, 2) AS credits,
       (3 * sum(credits_used))::DECIMAL(22, 2) AS estimated_cost_usd,
       (3 * sum(credits_used_compute) FILTER (start_time > '2026-02-01'))::DECIMAL(28, 9)
           AS compute_cost_usd
FROM warehouse_metering
WHERE start_time >= '2026-02-01'
