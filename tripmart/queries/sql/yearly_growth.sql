WITH years AS (
    SELECT year(pickup_datetime)::INT AS pickup_year,
           count(*) AS total_trips,
           sum(total_amount)::DECIMAL(22, 2) AS total_revenue
    FROM $clean_trips
    GROUP BY ALL
)
SELECT this.*,
       100 * (this.total_trips - earlier.total_trips) / earlier.total_trips AS trips_growth_pct,
       100 * (this.total_revenue - earlier.total_revenue)::DOUBLE / earlier.total_revenue
           AS revenue_growth_pct
FROM years AS this
LEFT JOIN years AS earlier ON earlier.pickup_year = this.pickup_year - 1
