SELECT count(*) AS raw_rows,
       count(*) FILTER (is_clean) AS clean_rows,
       raw_rows - clean_rows AS removed_rows,
       100 * removed_rows / nullif(raw_rows, 0) AS removed_pct
FROM $judged_trips
