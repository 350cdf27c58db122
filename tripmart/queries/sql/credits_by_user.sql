WITH hours AS (
    SELECT *, epoch_us(start_time) AS opens, opens + 3600000000 AS closes FROM warehouse_metering
),
runs AS (
    SELECT *, epoch_us(start_time) AS starts, starts + 1000 * total_elapsed_time::HUGEINT AS ends
    FROM query_history
    WHERE total_elapsed_time > 0
),
met AS (
    SELECT hours.warehouse_name, opens, user_name, credits_used_compute::DOUBLE AS credits,
           if(starts IS NULL, NULL, least(ends, closes) - greatest(starts, opens)) AS overlap
    FROM hours
    LEFT JOIN runs
        ON runs.warehouse_name = hours.warehouse_name AND starts < closes AND ends > opens
)
SELECT warehouse_name,
       user_name,
       overlap IS NULL AS idle,
       coalesce(sum(overlap) / 1000000, 0) AS busy_seconds,
       sum(credits * coalesce(overlap / all_overlap, 1)) AS credits
FROM (SELECT *, sum(overlap) OVER (PARTITION BY warehouse_name, opens) AS all_overlap FROM met)
GROUP BY ALL
