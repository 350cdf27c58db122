SELECT usage_date,
       (COLUMNS('(.*)_bytes')::HUGEINT * 2000 // 1073741824 + 1) // 2 / 1000 AS '\1_gb'
FROM storage_usage
WHERE usage_date > '2026-01-21'
