WITH kept AS (
    SELECT 'trip_distance' AS measure, trip_distance::VARCHAR::DECIMAL(20, 17) AS value
    FROM raw_trips
    WHERE trip_distance BETWEEN 0 AND 30
    UNION ALL
    SELECT 'total_amount', total_amount::DECIMAL(20, 17)
    FROM raw_trips
    WHERE total_amount BETWEEN -10 AND 100
),
spans AS (
    SELECT measure,
           min(value) - if(min(value) = max(value), 0.5, 0) AS low,
           max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM kept
    GROUP BY measure
)
SELECT measure,
       least(
           ((value - low) * 100000000000000000)::HUGEINT * 60
           // ((high - low) * 100000000000000000)::HUGEINT + 1,
           60
       )::INT AS bin_no,
       (low * (61 - bin_no) + high * (bin_no - 1))::DOUBLE / 60 AS bin_low,
       (low * (60 - bin_no) + high * bin_no)::DOUBLE / 60 AS bin_high,
       count(*) AS row_count
FROM kept
JOIN spans USING (measure)
GROUP BY ALL
