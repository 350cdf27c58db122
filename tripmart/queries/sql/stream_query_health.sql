SELECT window_start,
       warehouse_name,
       count(*) AS total_queries,
       count(*) FILTER (execution_status = 'FAIL') AS failed_queries,
       ((20000 * failed_queries + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2)
           AS fail_rate_pct,
       (sum(total_elapsed_time)::BIGINT // count(*) * 0.001)::DECIMAL(18, 2) AS avg_duration_s,
       (max(total_elapsed_time) * 0.001)::DECIMAL(18, 2) AS max_duration_s
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, start_time) - to_minutes(unnest([0, 15, 30, 45]))
              AS window_start
    FROM query_history
)
GROUP BY window_start, warehouse_name
