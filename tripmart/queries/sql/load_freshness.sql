WITH counts AS (
    SELECT coalesce(
               max(loaded_at),
               (SELECT max(last_altered) FROM table_metadata
                WHERE (table_schema, table_name) = ('RAW', 'RAW_TRIPS'))
           ) AS last_load_at,
           count(*) AS raw_rows,
           count(*) FILTER (is_clean) AS staging_metric_rows,
           count(DISTINCT tpep_pickup_datetime::DATE) FILTER (is_clean) AS final_daily_rows,
           count(DISTINCT pulocationid) FILTER (is_clean) AS final_zone_rows,
           count(DISTINCT hour(tpep_pickup_datetime)) FILTER (is_clean) AS final_hourly_rows,
           TIMESTAMP '2026-02-20 12:00:00' AS checked_at
    FROM $judged_trips
)
SELECT last_load_at,
       date_diff('hour', last_load_at, checked_at) AS hours_since_last_load,
       * EXCLUDE (last_load_at)
FROM counts
