SELECT start_time::DATE AS day, sum(credits_used_compute)::DECIMAL(28, 9) AS daily_credits
FROM warehouse_metering
WHERE start_time > '2026-01-21 12:00:00'
GROUP BY ALL
