-- uses: checked_fetches, flat_bodies
SELECT fetch_id, cve_id,
    lag(score) OVER (PARTITION BY cve_id ORDER BY fetched_at, fetch_id) AS old_score,
    score AS new_score, old_score < 9 AND new_score >= 9 AS became_critical
FROM (
    SELECT *, try_cast(cells.cvss_base_score AS DOUBLE) AS score
    FROM checked_fetches JOIN flat_bodies USING (body_key)
    WHERE outcome = 'published' AND cells.cvss_base_score SIMILAR TO '[0-9]+(\.[0-9]+)?'
        AND score <= 10
)
QUALIFY new_score > old_score
