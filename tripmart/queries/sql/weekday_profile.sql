SELECT isodow(trip_date)::INT AS iso_weekday,
       strftime(trip_date, '%a') AS day_name,
       avg(trip_count) AS avg_daily_trips
FROM $daily_summary
GROUP BY ALL
