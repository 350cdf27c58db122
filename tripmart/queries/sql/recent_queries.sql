-- The queries of the seven days before 2026-02-20 12:00:00, and any later ones.
SELECT * FROM query_history WHERE start_time > '2026-02-13 12:00:00'
