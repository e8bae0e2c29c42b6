WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, unnest([array_to_string(words[first:first + 2], ' ')
            FOR first IN range(1, greatest(len(words) - 1, 2))]) AS shingle
        FROM texts WHERE len(words) > 0
    )
), links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY a, b, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
    doc_id = component_id AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
GROUP BY doc_id, size
