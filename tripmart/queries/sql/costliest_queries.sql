SELECT query_id,
       (row_number() OVER (ORDER BY credits_used_cloud_services DESC NULLS LAST, query_id))::INT
           AS position,
       query_text,
       user_name,
       (total_elapsed_time * 0.001)::DECIMAL(19, 3) AS seconds,
       credits_used_cloud_services
FROM $recent_queries
QUALIFY position <= 10
