SELECT cve_id, shard IS NOT NULL AS in_dataset, cvss_version, cvss_base_score, cvss_vector,
    cvss_source,
    CASE cvss_source WHEN 'cna' THEN assigner_short_name WHEN 'cisa-adp' THEN 'CISA-ADP' END
        AS scored_by
FROM (SELECT DISTINCT cve_id FROM kev_catalog WHERE cve_id <> '') LEFT JOIN shard_rows
    USING (cve_id)
