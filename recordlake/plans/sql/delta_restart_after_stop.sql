-- uses: delta_refresh
SELECT cve_id, date_updated, description_en, cvss_base_score, cisa_kev, kev_date_added, shard
FROM delta_refresh
