-- uses: changes_since, tree_paths, flat_bodies, kev_refresh
WITH answers AS (
    SELECT cve_id, state, cells, band
    FROM changes_since
    JOIN tree_paths ON file_path = regexp_extract(record_link, '(?:^|/)(cves/.*)', 1)
    JOIN flat_bodies USING (body_key)
    WHERE cells.cve_id = changes_since.cve_id AND id_year IS NOT NULL
)
SELECT cells.*, band AS shard FROM answers WHERE state = 'PUBLISHED'
UNION ALL
SELECT shard_rows.* REPLACE (
    coalesce(kev_refresh.cisa_kev, shard_rows.cisa_kev) AS cisa_kev,
    coalesce(kev_refresh.kev_date_added, shard_rows.kev_date_added) AS kev_date_added)
FROM shard_rows ANTI JOIN answers USING (cve_id) LEFT JOIN kev_refresh USING (cve_id)
