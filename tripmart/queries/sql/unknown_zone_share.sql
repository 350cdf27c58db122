SELECT count(*) AS total_trips,
       count(*) FILTER (coalesce(pu_borough, 'N/A') IN ('Unknown', 'N/A')) AS unknown_trips,
       unknown_trips / nullif(total_trips, 0) AS unknown_share
FROM $fact_trips
