SELECT (row_number() OVER (ORDER BY row_count DESC, pulocationid NULLS LAST))::INT AS position,
       *,
       ((20000 * row_count // (SELECT count(*) FROM raw_trips) + 1) // 2 * 0.01)::DECIMAL(5, 2)
           AS row_pct
FROM (SELECT pulocationid, count(*) AS row_count FROM raw_trips GROUP BY ALL)
QUALIFY position <= 10
