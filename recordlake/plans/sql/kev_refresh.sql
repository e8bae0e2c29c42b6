-- uses: kev_diff
SELECT *, (old_cisa_kev, old_kev_date_added) <> (cisa_kev, kev_date_added) AS values_changed
FROM (
    SELECT cve_id, shard, cisa_kev AS old_cisa_kev, kev_date_added AS old_kev_date_added,
        if(listed_on IS NULL, '0', '1') AS cisa_kev, coalesce(listed_on, '') AS kev_date_added
    FROM shard_rows SEMI JOIN kev_diff USING (cve_id) LEFT JOIN catalog_entries USING (cve_id)
    WHERE cve_id SIMILAR TO 'CVE-[0-9]{4}-[0-9]+'
)
