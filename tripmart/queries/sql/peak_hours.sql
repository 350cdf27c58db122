SELECT (row_number() OVER (ORDER BY trip_count DESC, pickup_hour))::INT AS position,
       pickup_hour,
       trip_count,
       avg_speed
FROM $hourly_patterns
