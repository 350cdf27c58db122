SELECT *, count(*) AS occurrences
FROM (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
    FROM raw_trips
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
