-- uses: tree_paths, bodies
WITH RECURSIVE ids AS (
    SELECT cve_id, state, CASE WHEN state = 'REJECTED' THEN
        list_filter(doc ->> '$.containers.cna.replacedBy[*]', lambda id: id <> '')[1] END AS target
    FROM tree_paths JOIN bodies USING (body_key)
    WHERE cve_id <> ''
    QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY state <> 'PUBLISHED',
        file_path DESC) = 1
), walks AS (
    SELECT cve_id AS origin, cve_id AS reached, [cve_id] AS seen FROM ids WHERE state = 'REJECTED'
    UNION ALL
    SELECT origin, target, seen || [target]
    FROM walks JOIN ids ON cve_id = reached WHERE NOT list_contains(seen, target)
)
SELECT origin AS cve_id,
    CASE WHEN target IS NOT NULL THEN 'ring' WHEN state IS NULL THEN 'unknown'
        WHEN state = 'PUBLISHED' THEN 'published' ELSE 'dead_end' END AS outcome,
    if(outcome = 'ring', NULL, reached) AS final_id,
    if(outcome = 'ring', NULL, len(seen) - 1)::INT AS hops
FROM walks LEFT JOIN ids ON ids.cve_id = reached
QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY origin)
