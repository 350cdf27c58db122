SELECT pu_service_zone,
       do_service_zone,
       count(*) AS trip_count,
       sum(total_amount)::DECIMAL(22, 2) AS total_revenue,
       avg(total_amount::DOUBLE) AS avg_revenue,
       count(*) / sum(count(*)) OVER () AS trip_share,
       sum(total_amount)::DOUBLE / sum(sum(total_amount)) OVER () AS revenue_share
FROM $fact_trips
GROUP BY pu_service_zone, do_service_zone
