-- uses: applied_answers, kev_refresh, stored_facts
SELECT *, '2026-10-01T07:00:00+00:00' AS run_utc
FROM (
    SELECT cve_id, change_type, if(change_type = 'removed', '', cells.date_updated) AS date_updated,
        band AS shard
    FROM applied_answers WHERE change_type IS NOT NULL
    UNION ALL
    SELECT cve_id, 'updated', date_updated, band
    FROM stored_facts SEMI JOIN kev_refresh USING (cve_id) ANTI JOIN applied_answers USING (cve_id)
)
