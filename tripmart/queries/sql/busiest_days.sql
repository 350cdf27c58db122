SELECT (row_number() OVER (ORDER BY trip_count DESC, trip_date))::INT AS position,
       trip_date,
       trip_count
FROM $daily_summary
QUALIFY position <= 3
