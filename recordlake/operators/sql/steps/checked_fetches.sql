-- Each download once, with its outcome.
-- uses: bodies
SELECT landed.*, 'fetch ' || fetch_id AS body_key,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN doc IS NULL THEN 'unreadable'
        WHEN bodies.cve_id <> landed.cve_id THEN 'wrong_id'
        WHEN id_year IS NULL THEN 'no_year'
        WHEN state = 'PUBLISHED' THEN 'published'
        ELSE 'unpublished' END AS outcome,
    outcome IN ('published', 'unpublished') AS is_good
FROM (SELECT DISTINCT * EXCLUDE (body) FROM record_fetches) AS landed
LEFT JOIN bodies ON bodies.body_key = 'fetch ' || fetch_id
