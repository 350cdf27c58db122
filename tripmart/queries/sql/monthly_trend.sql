SELECT strftime(pickup_datetime, '%Y-%m') AS year_month,
       count(*) AS total_trips,
       sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM $clean_trips
GROUP BY ALL
