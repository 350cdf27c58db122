-- The words of each document, and the places where the three base phrases stand unchanged.
WITH split AS (
    SELECT doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM $lowered_texts
),
numbered AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
phrases AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER text AS two,
           lead(word, 2) OVER text AS third
    FROM numbered
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
places AS (
    SELECT doc_id, place,
           CASE WHEN two = 'cc by' THEN 'cc-by'
                WHEN two = 'general public' AND third = 'license' THEN 'gpl'
                WHEN two = 'all rights' AND third = 'reserved' THEN 'reserved' END AS label
    FROM phrases
    WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY ALL
