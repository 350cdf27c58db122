SELECT categorie_distance,
       (row_number() OVER (ORDER BY count(*) DESC, categorie_distance))::INT AS position,
       count(*) AS trip_count,
       avg(total_amount::DOUBLE) AS avg_revenue,
       count(*) / sum(count(*)) OVER () AS trip_share,
       sum(total_amount)::DOUBLE / sum(sum(total_amount)) OVER () AS revenue_share
FROM $trip_metrics
GROUP BY categorie_distance
