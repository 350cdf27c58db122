WITH counts AS (
    SELECT unnest(['congestion_surcharge', 'extra']) AS suspect,
           count(*) AS mismatch_rows,
           unnest([
               count(*) FILTER (congestion_surcharge IN (gap, -gap)),
               count(*) FILTER (extra IN (gap, -gap))
           ]) AS explained_rows
    FROM $total_mismatches
)
SELECT *,
       ((20000 * explained_rows + mismatch_rows) // nullif(2 * mismatch_rows, 0) * 0.01)
           ::DECIMAL(5, 2) AS explained_pct
FROM counts
