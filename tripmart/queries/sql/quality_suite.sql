WITH counts (layer, kind, failures) AS (
    SELECT 'raw', 'not_null', MAP {
        'tpep_pickup_datetime': count(*) - count(tpep_pickup_datetime),
        'pulocationid': count(*) - count(pulocationid),
        'dolocationid': count(*) - count(dolocationid)
    } FROM raw_trips
    UNION ALL SELECT 'lookup', unnest(['not_null', 'unique']), unnest([
        MAP {'locationid': count(*) - count(locationid)},
        MAP {'locationid': count(DISTINCT locationid) FILTER (copies > 1)}
    ]) FROM (SELECT *, count(*) OVER (PARTITION BY locationid) AS copies FROM taxi_zones)
    UNION ALL SELECT 'staging', unnest(['not_null', 'expression', 'accepted_values']), unnest([
        MAP {
            'pickup_datetime': count(*) - count(pickup_datetime),
            'pu_location_id': count(*) - count(pu_location_id),
            'do_location_id': count(*) - count(do_location_id),
            'fare_amount': count(*) - count(fare_amount),
            'total_amount': count(*) - count(total_amount)
        },
        MAP {
            'fare_amount': count(*) FILTER (fare_amount < 0),
            'total_amount': count(*) FILTER (total_amount < 0),
            'trip_distance': count(*) FILTER (trip_distance < 0),
            'dropoff_datetime': count(*) FILTER (dropoff_datetime <= pickup_datetime)
        },
        MAP {
            'payment_type': count(DISTINCT payment_type) FILTER (payment_type NOT BETWEEN 0 AND 6),
            'rate_code_id':
                count(DISTINCT rate_code_id) FILTER (rate_code_id NOT IN (1, 2, 3, 4, 5, 6, 99)),
            'vendor_id': count(DISTINCT vendor_id) FILTER (vendor_id NOT IN (1, 2, 6, 7))
        }
    ]) FROM $clean_trips
    UNION ALL SELECT 'metrics', 'accepted_range', MAP {
        'trip_duration_minutes': count(*) FILTER (trip_duration_minutes <= 0),
        'avg_speed_mph': count(*) FILTER (avg_speed_mph NOT BETWEEN 0 AND 100),
        'tip_percentage': count(*) FILTER (tip_percentage < 0)
    } FROM $trip_metrics
    UNION ALL SELECT 'daily', unnest(['not_null', 'unique', 'accepted_range']), unnest([
        MAP {'trip_date': count(*) - count(trip_date)},
        MAP {'trip_date': count(DISTINCT trip_date) FILTER (copies > 1)},
        MAP {'avg_revenue_per_trip': count(*) FILTER (avg_revenue_per_trip <= 0)}
    ]) FROM (SELECT *, count(*) OVER (PARTITION BY trip_date) AS copies FROM $daily_summary)
    UNION ALL SELECT 'hourly', unnest(['not_null', 'unique', 'accepted_range']), unnest([
        MAP {'pickup_hour': count(*) - count(pickup_hour)},
        MAP {'pickup_hour': count(DISTINCT pickup_hour) FILTER (copies > 1)},
        MAP {'pickup_hour': count(*) FILTER (pickup_hour NOT BETWEEN 0 AND 23)}
    ]) FROM (SELECT *, count(*) OVER (PARTITION BY pickup_hour) AS copies FROM $hourly_patterns)
    UNION ALL
    SELECT 'zone', unnest(['not_null', 'unique', 'relationship', 'accepted_values', 'expression']),
           unnest([
        MAP {
            'pu_location_id': count(*) - count(pu_location_id),
            'borough': count(*) - count(borough),
            'zone': count(*) - count(zone),
            'service_zone': count(*) - count(service_zone),
            'total_trips': count(*) - count(total_trips),
            'avg_distance': count(*) - count(avg_distance),
            'avg_revenue': count(*) - count(avg_revenue),
            'total_revenue': count(*) - count(total_revenue)
        },
        MAP {'pu_location_id': count(DISTINCT pu_location_id) FILTER (copies > 1)},
        MAP {'pu_location_id': count(*) FILTER (is_orphan)},
        MAP {'service_zone': count(DISTINCT service_zone) FILTER (
            service_zone NOT IN ('Yellow Zone', 'Boro Zone', 'Airports', 'EWR', 'N/A', 'Unknown')
        )},
        MAP {
            'total_trips': count(*) FILTER (total_trips <= 0),
            'avg_distance': count(*) FILTER (avg_distance < 0),
            'avg_revenue': count(*) FILTER (avg_revenue < 0),
            'total_revenue': count(*) FILTER (total_revenue < 0)
        }
    ]) FROM (
        SELECT *,
               count(*) OVER (PARTITION BY pu_location_id) AS copies,
               pu_location_id NOT IN (SELECT locationid FROM taxi_zones) AS is_orphan
        FROM $zone_analysis
    )
)
SELECT layer,
       entry.key AS column_name,
       kind,
       entry.value AS failures,
       CASE WHEN entry.value = 0 THEN 'pass'
            WHEN kind = 'relationship' OR entry.key = 'avg_speed_mph' THEN 'warn'
            ELSE 'error' END AS status
FROM (SELECT layer, kind, unnest(map_entries(failures)) AS entry FROM counts)
