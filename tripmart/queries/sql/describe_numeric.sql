SELECT measure,
       count(value) AS value_count,
       count(source_file) - count(value) AS null_count,
       avg(value) AS mean,
       stddev_samp(value) AS std,
       min(value) AS min_value,
       min(value) FILTER (4 * place >= size) AS p25,
       min(value) FILTER (2 * place >= size) AS p50,
       min(value) FILTER (4 * place >= 3 * size) AS p75,
       max(value) AS max_value
FROM unnest([
    'trip_distance', 'fare_amount', 'tip_amount', 'tolls_amount', 'total_amount', 'passenger_count',
    'trip_duration_min', 'avg_speed_mph'
]) AS measures (measure)
LEFT JOIN (
    SELECT *,
           row_number() OVER (PARTITION BY measure ORDER BY value NULLS LAST) AS place,
           count(value) OVER (PARTITION BY measure) AS size
    FROM $measure_values
) USING (measure)
GROUP BY measure
