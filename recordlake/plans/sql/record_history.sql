-- uses: checked_fetches, flat_bodies
WITH seen AS (
    SELECT cve_id, fetched_at, fetch_id, state, cells.cvss_base_score, cells.cwe_ids_all
    FROM checked_fetches JOIN flat_bodies USING (body_key) WHERE is_good
), compared AS (
    SELECT *, (state, cvss_base_score, cwe_ids_all) IS DISTINCT FROM
        lag((state, cvss_base_score, cwe_ids_all))
        OVER (PARTITION BY cve_id ORDER BY fetched_at, fetch_id) AS opens
    FROM seen
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cve_id ORDER BY fetched_at, fetch_id)
        AS version_no
    FROM compared
)
SELECT cve_id, version_no, state, cvss_base_score, cwe_ids_all, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY cve_id ORDER BY version_no) AS valid_to,
    count(*) AS fetch_count
FROM numbered
GROUP BY cve_id, version_no, state, cvss_base_score, cwe_ids_all
