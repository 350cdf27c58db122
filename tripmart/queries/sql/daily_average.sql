SELECT count(*) AS day_count,
       avg(trip_count) AS trips_per_day,
       avg(total_revenue::DOUBLE) AS revenue_per_day
FROM $daily_summary
