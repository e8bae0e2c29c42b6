-- uses: published_files
SELECT cve_id,
    if(length(description_en) > 200, left(description_en, 200) || '…', description_en)
        AS description_en,
    '0' AS cisa_kev, '' AS kev_date_added,
    CASE WHEN id_year <= 2021 THEN 'cve_2021_and_before' WHEN id_year <= 2024
        THEN 'cve_2022_to_2024'
        ELSE 'cve_2025_to_now' END AS shard
FROM published_files
WHERE id_year IS NOT NULL
QUALIFY file_path = max(file_path) OVER (PARTITION BY cve_id)
