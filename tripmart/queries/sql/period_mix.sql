SELECT periode_journee,
       (row_number() OVER (ORDER BY count(*) DESC, periode_journee))::INT AS position,
       count(*) AS trip_count,
       count(*) / sum(count(*)) OVER () AS trip_share
FROM $trip_metrics
GROUP BY periode_journee
