-- uses: tree_paths, bodies
SELECT file_path,
    CASE WHEN folder_year IS NULL THEN 'ignored' WHEN doc IS NULL THEN 'unreadable'
        WHEN state = 'PUBLISHED' THEN 'published' ELSE 'unpublished' END AS status,
    folder_year, cve_id, state, strlen(body) AS body_bytes
FROM tree_paths LEFT JOIN bodies USING (body_key)
