-- uses: applied_answers, kev_refresh
SELECT cells.*, band AS shard FROM applied_answers WHERE outcome = 'published'
UNION ALL
SELECT shard_rows.* REPLACE (
    coalesce(kev_refresh.cisa_kev, shard_rows.cisa_kev) AS cisa_kev,
    coalesce(kev_refresh.kev_date_added, shard_rows.kev_date_added) AS kev_date_added)
FROM shard_rows ANTI JOIN applied_answers USING (cve_id) LEFT JOIN kev_refresh USING (cve_id)
