SELECT count(*) AS total_queries,
       count(*) FILTER (execution_status = 'FAIL') AS failed_queries,
       ((20000 * failed_queries + count(*)) // nullif(2 * count(*), 0) * 0.01)::DECIMAL(5, 2)
           AS fail_rate_pct,
       (sum(total_elapsed_time)::BIGINT // nullif(count(*), 0) * 0.001)::DECIMAL(18, 2)
           AS avg_duration_s,
       (max(total_elapsed_time) * 0.001)::DECIMAL(18, 2) AS max_duration_s
FROM $recent_queries
