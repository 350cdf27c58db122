WITH counts AS (
    SELECT column_name, code, count(*) AS row_count
    FROM (
        SELECT 'payment_type' AS column_name, payment_type::VARCHAR AS code FROM raw_trips
        UNION ALL SELECT 'ratecodeid', ratecodeid::VARCHAR FROM raw_trips
        UNION ALL SELECT 'vendorid', vendorid::VARCHAR FROM raw_trips
        UNION ALL SELECT 'store_and_fwd_flag', store_and_fwd_flag FROM raw_trips
    )
    GROUP BY ALL
),
-- The short labels that profiles show for payment, tariff and vendor codes.
labels (column_name, codes) AS (
    VALUES ('payment_type', MAP {
               '0': 'Flex Fare', '1': 'Carte bancaire', '2': 'Espèces', '3': 'Sans frais',
               '4': 'Litige', '5': 'Inconnu', '6': 'Trajet annulé'}),
           ('ratecodeid', MAP {
               '1': 'Standard', '2': 'JFK', '3': 'Newark', '4': 'Nassau/Westchester',
               '5': 'Négocié', '6': 'Trajet groupé', '99': 'Null/inconnu'}),
           ('vendorid', MAP {
               '1': 'Creative Mobile', '2': 'Curb Mobility', '6': 'Myle Technologies',
               '7': 'Helix'})
)
SELECT column_name,
       code,
       coalesce(codes[code], '?') AS label,
       row_count,
       ((20000 * row_count // (SELECT count(*) FROM raw_trips) + 1) // 2 * 0.01)::DECIMAL(5, 2)
           AS row_pct
FROM counts
LEFT JOIN labels USING (column_name)
