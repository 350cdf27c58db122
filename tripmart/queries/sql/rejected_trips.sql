SELECT * EXCLUDE (
           is_clean, ok_amounts, ok_distance, ok_chronology, ok_duration, ok_rate_code, ok_zones,
           ok_period
       ),
       concat_ws(
           ',',
           if(ok_amounts, NULL, 'amounts'),
           if(ok_distance, NULL, 'distance'),
           if(ok_chronology, NULL, 'chronology'),
           if(ok_duration, NULL, 'duration'),
           if(ok_rate_code, NULL, 'rate_code'),
           if(ok_zones, NULL, 'zones'),
           if(ok_period, NULL, 'period')
       ) AS reasons
FROM $judged_trips
WHERE NOT is_clean
