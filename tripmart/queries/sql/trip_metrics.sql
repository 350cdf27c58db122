SELECT *,
       CAST((date_diff('second', pickup_datetime, dropoff_datetime) * 10 + 3) // 6 * 0.01
            AS DECIMAL(12, 2)) AS trip_duration_minutes,
       round(trip_distance / (nullif(trip_duration_minutes, 0)::DOUBLE / 60), 2) AS avg_speed_mph,
       CAST(((tip_amount * 100)::BIGINT * 20000 + (fare_amount * 100)::BIGINT)
            // if(payment_type = 1, (fare_amount * 200)::BIGINT, NULL) * 0.01
            AS DECIMAL(18, 2)) AS tip_percentage,
       hour(pickup_datetime)::INT AS pickup_hour,
       day(pickup_datetime)::INT AS pickup_day,
       month(pickup_datetime)::INT AS pickup_month,
       strftime(pickup_datetime, '%a') AS day_of_week,
       ['courte', 'moyenne', 'longue'][1 + (trip_distance >= 2)::INT + (trip_distance >= 10)::INT]
           AS categorie_distance,
       ['nuit', 'matin', 'apres-midi', 'soir'][1 + pickup_hour // 6] AS periode_journee
FROM $clean_trips
