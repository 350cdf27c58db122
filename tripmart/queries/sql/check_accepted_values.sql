WITH trips AS $clean_trips
SELECT *, count(*) AS occurrences
FROM (
    SELECT 'payment_type' AS column_name, payment_type AS value
    FROM trips WHERE payment_type NOT BETWEEN 0 AND 6
    UNION ALL
    SELECT 'rate_code_id', rate_code_id FROM trips WHERE rate_code_id NOT IN (1, 2, 3, 4, 5, 6, 99)
    UNION ALL
    SELECT 'vendor_id', vendor_id FROM trips WHERE vendor_id NOT IN (1, 2, 6, 7)
)
GROUP BY ALL
