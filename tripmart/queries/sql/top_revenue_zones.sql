SELECT (row_number() OVER (ORDER BY total_revenue DESC, pu_location_id))::INT AS position,
       pu_location_id, zone, borough, total_trips, total_revenue
FROM $zone_analysis
QUALIFY position <= 10
