-- uses: changes_since, checked_fetches
SELECT cve_id, record_link, fetch_id, http_status, coalesce(outcome, 'not_fetched') AS outcome
FROM changes_since LEFT JOIN checked_fetches USING (cve_id, record_link)
QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
