WITH months AS (
    SELECT strftime(pickup_datetime, '%Y-%m') AS year_month,
           coalesce(sum(COLUMNS('amount|extra|tax|surcharge|fee')), 0)
    FROM $clean_trips
    GROUP BY ALL
),
balanced AS (
    SELECT *, total_amount - fare_amount - extra - mta_tax - tip_amount - tolls_amount
              - improvement_surcharge - congestion_surcharge - airport_fee - cbd_congestion_fee
              AS unexplained
    FROM months
)
SELECT year_month, component, amount::DECIMAL(22, 2) AS amount,
       amount::DOUBLE / total_amount AS revenue_share
FROM (
    UNPIVOT balanced ON COLUMNS(* EXCLUDE (year_month, total_amount))
    INTO NAME component VALUE amount
)
