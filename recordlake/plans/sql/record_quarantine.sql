-- uses: tree_paths, bodies
SELECT file_path, problem, owner_org
FROM (
    SELECT *, count(*) OVER (PARTITION BY cve_id) AS copies
    FROM tree_paths LEFT JOIN bodies USING (body_key)
    WHERE folder_year IS NOT NULL
), LATERAL (VALUES
    ('unreadable', doc IS NULL),
    ('no_id', cve_id = ''),
    ('malformed_id', cve_id <> '' AND cve_id NOT SIMILAR TO 'CVE-[0-9]{4}-[0-9]+'),
    ('name_mismatch', cve_id <> '' AND cve_id || '.json' <> string_split(file_path, '/')[-1]),
    ('wrong_folder', id_year <> folder_year),
    ('repeated_id', cve_id <> '' AND copies > 1),
    ('unknown_state', state NOT IN ('PUBLISHED', 'REJECTED', 'RESERVED')),
    ('no_cna', state = 'PUBLISHED' AND json_type(doc, '$.containers.cna') IS DISTINCT FROM 'OBJECT')
) AS _(problem, holds)
WHERE holds
