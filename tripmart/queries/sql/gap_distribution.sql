SELECT gap, count(*) AS row_count FROM $billing_gaps WHERE gap <> 0 GROUP BY gap
