-- uses: stored_facts
SELECT cve_id, shard IS NOT NULL AS in_dataset, valid_score AS score, vendors, products
FROM (SELECT cve_id FROM kev_catalog WHERE cve_id <> '' EXCEPT SELECT cve_id FROM kev_snapshot)
LEFT JOIN stored_facts USING (cve_id)
