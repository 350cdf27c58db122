WITH counts AS (
    SELECT count(*) AS mismatch_rows,
           count(if(abs(COLUMNS('fare|extra|tax|tip|tolls|surcharge|fee')) = abs(gap), 1, NULL))
    FROM $total_mismatches
)
SELECT suspect,
       mismatch_rows,
       explained_rows,
       ((20000 * explained_rows + mismatch_rows) // nullif(2 * mismatch_rows, 0) * 0.01)
           ::DECIMAL(5, 2) AS explained_pct
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (mismatch_rows)) INTO NAME suspect VALUE explained_rows)
