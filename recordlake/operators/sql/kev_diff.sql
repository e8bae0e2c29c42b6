-- uses: catalog_entries
SELECT cve_id,
    CASE WHEN old_date_added IS NULL THEN 'added' WHEN date_added IS NULL THEN 'dropped'
        ELSE 'changed' END AS change_type,
    old_date_added, date_added AS new_date_added,
    old_ransomware, known_ransomware_campaign_use AS new_ransomware
FROM (
    SELECT cve_id, coalesce(date_added, '') AS old_date_added,
        coalesce(known_ransomware_campaign_use, '') AS old_ransomware
    FROM kev_snapshot
)
FULL JOIN catalog_entries USING (cve_id)
WHERE old_date_added IS DISTINCT FROM new_date_added
    OR old_ransomware IS DISTINCT FROM new_ransomware
