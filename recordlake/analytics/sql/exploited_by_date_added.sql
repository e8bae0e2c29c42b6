SELECT cve_id, row_number() OVER (ORDER BY nullif(kev_date_added, '') NULLS LAST, cve_id) AS row_no,
    kev_date_added, cvss_base_score, vendors, products
FROM shard_rows
WHERE cisa_kev = '1'
