WITH runs AS (
    SELECT *, start_time + to_microseconds(1000 * (greatest(total_elapsed_time, 0) + 60000))
              AS awake_until
    FROM query_history
    WHERE warehouse_name IS NOT NULL
),
marked AS (
    SELECT *, coalesce(start_time > max(awake_until) OVER (
               PARTITION BY warehouse_name ORDER BY start_time, query_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), true) AS opens
    FROM runs
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY warehouse_name ORDER BY start_time, query_id)
              AS session_no
    FROM marked
)
SELECT warehouse_name,
       min(start_time) AS session_start,
       max(awake_until) AS session_end,
       count(*) AS query_count
FROM numbered
GROUP BY warehouse_name, session_no
