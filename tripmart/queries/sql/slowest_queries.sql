SELECT query_id,
       (row_number() OVER (ORDER BY total_elapsed_time DESC, query_id))::INT AS position,
       query_text[:200] AS query_excerpt,
       user_name,
       warehouse_name,
       (total_elapsed_time * 0.001)::DECIMAL(18, 2) AS duration_s,
       credits_used_cloud_services
FROM $recent_queries
QUALIFY position <= 10
