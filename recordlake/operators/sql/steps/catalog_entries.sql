-- The last catalog entry of each id.
SELECT cve_id, coalesce(date_added, '') AS date_added,
    coalesce(known_ransomware_campaign_use, '') AS known_ransomware_campaign_use,
    split_part(trim(regexp_replace(coalesce(date_added, ''), '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g')),
        'T', 1) AS listed_on
FROM kev_catalog
WHERE cve_id <> ''
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY cve_id)
