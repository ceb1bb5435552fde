WITH texts AS (
    SELECT false AS is_item, doc_id AS id,
           regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM documents
    UNION ALL
    SELECT true, min(item_id), regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM benchmark
    GROUP BY words
), shingles AS (
    SELECT DISTINCT is_item, id,
           unnest(list_transform(range(greatest(len(words) - 4, 1)),
                                 lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS shingle
    FROM texts
    WHERE len(words) > 0
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingles
    WHERE is_item
), matches AS (
    SELECT id AS doc_id, item_id, count(*) / size AS share
    FROM shingles JOIN items USING (shingle)
    WHERE NOT is_item
    GROUP BY id, item_id, size
    HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id,
       count(share) > 0 AS contaminated,
       count(share) AS n_items,
       first(item_id ORDER BY share DESC, item_id) AS item_id,
       max(share) AS containment
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
