SELECT month, warehouse_name, threshold_pct, action, start_time AS reached_at, running_credits
FROM (
    SELECT *, (sum(credits_used) OVER (PARTITION BY month, warehouse_name ORDER BY start_time))
              ::DECIMAL(28, 9) AS running_credits
    FROM (SELECT *, date_trunc('month', start_time)::DATE AS month FROM warehouse_metering)
)
JOIN (
    VALUES (50, 'NOTIFY'), (80, 'NOTIFY'), (95, 'SUSPEND'), (100, 'SUSPEND_IMMEDIATE')
) AS thresholds (threshold_pct, action) ON running_credits >= threshold_pct
QUALIFY
    row_number() OVER (PARTITION BY month, warehouse_name, threshold_pct ORDER BY start_time) = 1
