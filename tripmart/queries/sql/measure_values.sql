-- One row per raw row and numeric measure, with NaN and infinities as null.
SELECT source_file, measure, if(isfinite(value), value, NULL) AS value
FROM (
    SELECT source_file, COLUMNS([
        'trip_distance', 'fare_amount', 'tip_amount', 'tolls_amount', 'total_amount',
        'passenger_count', 'trip_duration_min', 'avg_speed_mph'
    ])::DOUBLE
    FROM $raw_trip_metrics
) UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (source_file))))
