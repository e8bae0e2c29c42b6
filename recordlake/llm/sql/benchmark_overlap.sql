WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT * FROM benchmark)
), windows AS (
    SELECT item_id::TEXT AS item_id, least(len(words), 10) AS width,
        words[first:first + width - 1] AS phrase
    FROM texts, unnest(range(1, greatest(len(words) - 8, 2))) AS _(first)
    WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first,
        unnest([words[place:place + width - 1] FOR place IN range(1, len(words) - width + 2)])
            AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(first, first + width)) AS place
    FROM runs JOIN windows USING (width, phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), ''))
        AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL GROUP BY doc_id, n_words
