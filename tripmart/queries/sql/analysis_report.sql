SELECT 'monthly_trips' AS kpi, year_month AS item, NULL::INT AS position,
       total_trips::DOUBLE AS value
FROM $monthly_trend
UNION ALL
SELECT 'peak_hours', pickup_hour::VARCHAR, position, trip_count FROM $peak_hours
UNION ALL
SELECT 'top_pickup_zones', pu_location_id::VARCHAR,
       (row_number() OVER (ORDER BY total_trips DESC, pu_location_id))::INT AS position, total_trips
FROM $zone_analysis
QUALIFY position <= 10
UNION ALL
SELECT unnest(['avg_revenue_per_trip', 'avg_distance']), 'all', NULL,
       unnest([avg_revenue, avg_distance])
FROM $global_kpis
UNION ALL
SELECT unnest(['trips_per_day', 'revenue_per_day']), 'all', NULL,
       unnest([trips_per_day, revenue_per_day])
FROM $daily_average
