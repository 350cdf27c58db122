SELECT (row_number() OVER (ORDER BY sum(total_amount) DESC, pu_borough NULLS LAST))::INT
           AS position,
       pu_borough AS borough,
       count(*) AS total_trips,
       sum(total_amount)::DECIMAL(22, 2) AS total_revenue,
       count(*) / sum(count(*)) OVER () AS trip_share,
       sum(total_amount)::DOUBLE / sum(sum(total_amount)) OVER () AS revenue_share
FROM $fact_trips
GROUP BY pu_borough
