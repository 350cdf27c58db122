SELECT 'credits_daily' AS view_name, count(*) AS row_count FROM $credits_daily
UNION ALL SELECT 'cost_month', count(*) FROM $cost_month
UNION ALL SELECT 'queries_health', count(*) FROM $queries_health
UNION ALL SELECT 'slowest_queries', count(*) FROM $slowest_queries
UNION ALL SELECT 'failed_queries', count(*) FROM $failed_queries
UNION ALL SELECT 'storage_recent', count(*) FROM $storage_recent
UNION ALL SELECT 'load_freshness', count(*) FROM $load_freshness
