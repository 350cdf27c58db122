-- Each text with A to Z, and no other letters, in lower case.
SELECT doc_id,
       translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS lowered
FROM documents
