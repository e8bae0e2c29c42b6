-- uses: full_rebuild
WITH compared AS (
    SELECT *, list_filter(
        ['cve_id', 'assigner_short_name', 'date_published', 'date_updated', 'title',
            'description_en', 'cvss_version', 'cvss_base_score', 'cvss_vector', 'cvss_source',
            'cwe_ids_all', 'cisa_kev', 'kev_date_added', 'ssvc_exploitation', 'ssvc_automatable',
            'ssvc_technical_impact', 'vendors', 'products', 'cpes', 'shard'],
        lambda name, place: old_cells[place] <> new_cells[place]) AS names
    FROM (SELECT cve_id, [*COLUMNS(*)] AS old_cells FROM shard_rows)
    FULL JOIN (SELECT cve_id, [*COLUMNS(*)] AS new_cells FROM full_rebuild) USING (cve_id)
)
SELECT cve_id,
    CASE WHEN old_cells IS NULL THEN 'missing' WHEN new_cells IS NULL THEN 'extra'
        ELSE 'differs' END AS status,
    coalesce(array_to_string(names, ' | '), '') AS differing_columns
FROM compared
WHERE old_cells IS DISTINCT FROM new_cells
