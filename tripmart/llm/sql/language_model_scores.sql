-- The counts and the unigram score of each document. The empty word stands for the end token.
WITH tokens AS (
    SELECT doc_id, held_out,
           unnest(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') || ['']) AS word
    FROM $lowered_texts JOIN (SELECT doc_id, checksum % 7 = 2 AS held_out FROM $id_checksums)
         USING (doc_id)
),
counts AS (SELECT word, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY word),
totals AS (SELECT coalesce(sum(uses), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, n AS train_tokens,
       sum(log10((coalesce(uses, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (word), totals
GROUP BY ALL
