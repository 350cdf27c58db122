WITH months AS $monthly_trend
(SELECT 'quietest_day' AS record, trip_date::VARCHAR AS period, trip_count, total_revenue,
        100 * (trip_count / avg(trip_count) OVER () - 1) AS pct_vs_daily_mean
 FROM $daily_summary ORDER BY trip_count, trip_date LIMIT 1)
UNION ALL
(SELECT 'best_month_trips', *, NULL FROM months ORDER BY total_trips DESC, year_month LIMIT 1)
UNION ALL
(SELECT 'best_month_revenue', *, NULL FROM months ORDER BY total_revenue DESC, year_month LIMIT 1)
