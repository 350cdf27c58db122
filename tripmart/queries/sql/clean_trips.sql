-- The lists hold the published labels of the vendor, tariff and payment codes.
SELECT * RENAME (
           vendorid AS vendor_id,
           tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime,
           ratecodeid AS rate_code_id,
           pulocationid AS pu_location_id,
           dolocationid AS do_location_id
       )
FROM (
    SELECT trip.* EXCLUDE (
               source_file, loaded_at, is_clean, ok_amounts, ok_distance, ok_chronology,
               ok_duration, ok_rate_code, ok_zones, ok_period
           ) REPLACE (if(passenger_count <> 0, passenger_count, 1) AS passenger_count),
           coalesce(vendor.label, 'Autre/Inconnu') AS vendor_libelle,
           coalesce(tariff.label, 'Inconnu') AS rate_code_libelle,
           coalesce(payment.label, 'Autre') AS payment_libelle,
           source_file,
           loaded_at
    FROM $judged_trips AS trip
    LEFT JOIN (
        VALUES (1, 'Creative Mobile Technologies'), (2, 'Curb Mobility'), (6, 'Myle Technologies'),
               (7, 'Helix')
    ) AS vendor (code, label) ON vendor.code = vendorid
    LEFT JOIN (
        VALUES (1, 'Standard rate'), (2, 'JFK'), (3, 'Newark'), (4, 'Nassau or Westchester'),
               (5, 'Negotiated fare'), (6, 'Group ride'), (99, 'Null/unknown')
    ) AS tariff (code, label) ON tariff.code = ratecodeid
    LEFT JOIN (
        VALUES (0, 'Flex Fare trip'), (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'),
               (4, 'Dispute'), (5, 'Unknown'), (6, 'Voided trip')
    ) AS payment (code, label) ON payment.code = payment_type
    WHERE is_clean
)
