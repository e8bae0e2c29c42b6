-- uses: catalog_entries
SELECT cve_id, date_added, known_ransomware_campaign_use,
    (SELECT last(coalesce(nullif(date_released, ''), catalog_version) ORDER BY entry_no)
        FROM kev_catalog) AS catalog_date
FROM catalog_entries
