SELECT query_id, query_text[:200] AS query_excerpt, error_code, error_message, user_name, start_time
FROM $recent_queries
WHERE execution_status = 'FAIL'
