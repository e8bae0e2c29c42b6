-- Every file and download whose body is one JSON object, under a common key.
SELECT body_key, doc,
    coalesce(doc ->> '$.cveMetadata.cveId', '') AS cve_id,
    coalesce(doc ->> '$.cveMetadata.state', '') AS state,
    CASE WHEN regexp_full_match(split_part(cve_id, '-', 2), '[0-9]{1,9}')
        THEN split_part(cve_id, '-', 2)::INT END AS id_year,
    CASE WHEN id_year <= 2022 THEN 'cve_2022_and_before'
        WHEN id_year <= 2025 THEN 'cve_2023_to_2025'
        WHEN id_year > 2025 THEN 'cve_2026_to_now' END AS band
FROM (
    SELECT 'file ' || file_path AS body_key, try_cast(body AS JSON) AS doc FROM record_files
    UNION ALL
    SELECT DISTINCT 'fetch ' || fetch_id, try_cast(body AS JSON) FROM record_fetches
)
WHERE json_type(doc) = 'OBJECT'
