SELECT rule_name,
       count(reasons) AS failed_rows,
       ((20000 * count(reasons) // (SELECT nullif(count(*), 0) FROM raw_trips) + 1) // 2 * 0.01)
           ::DECIMAL(5, 2) AS failed_pct,
       count(*) FILTER (reasons = rule_name) AS sole_failure_rows
FROM unnest(['amounts', 'distance', 'chronology', 'duration', 'rate_code', 'zones', 'period'])
    AS rules (rule_name)
LEFT JOIN (SELECT reasons, unnest(split(reasons, ',')) AS rule_name FROM $rejected_trips)
    USING (rule_name)
GROUP BY rule_name
