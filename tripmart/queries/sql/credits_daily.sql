SELECT start_time::DATE AS day,
       warehouse_name,
       sum(credits_used_compute)::DECIMAL(24, 4) AS credits_compute,
       sum(credits_used_cloud_services)::DECIMAL(24, 4) AS credits_cloud_services,
       sum(credits_used)::DECIMAL(24, 4) AS credits_total
FROM warehouse_metering
WHERE start_time > '2026-01-21 12:00:00'
GROUP BY ALL
