WITH kept AS (
    SELECT doc ->> '$.cveMetadata.cveId' AS cve_id, doc
    FROM (
        SELECT file_path, try_cast(body AS JSON) AS doc FROM range_files
        UNION ALL
        SELECT file_path, try_cast(body AS JSON)
        FROM record_files ANTI JOIN range_files USING (file_path)
    )
    WHERE regexp_full_match(file_path, '(?s)cves/[0-9]{1,9}/(.*/)?CVE-[^/]*\.json')
        AND (doc ->> '$.cveMetadata.state') = 'PUBLISHED'
        AND regexp_full_match(split_part(cve_id, '-', 2), '[0-9]{1,9}')
    QUALIFY file_path = max(file_path) OVER (PARTITION BY cve_id)
), entries AS (
    SELECT cve_id, place - 1 AS container_no, entry_no, entry,
        [one FOR one IN json_extract(entry, '$.versions[*]')
            IF json_type(one) = 'OBJECT'] AS spans
    FROM kept,
        unnest(list_prepend(json_extract(doc, '$.containers.cna'),
            [one FOR one IN json_extract(doc, '$.containers.adp[*]')
                IF json_type(one) = 'OBJECT']))
            WITH ORDINALITY AS c(container, place),
        unnest([one FOR one IN json_extract(container, '$.affected[*]')
            IF json_type(one) = 'OBJECT'])
            WITH ORDINALITY AS e(entry, entry_no)
), texts AS (
    SELECT cve_id, container_no, entry_no, least(span_no, len(spans)) AS span_no,
        [trim(regexp_replace(coalesce(text, ''), '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g'))
            FOR text IN json_extract_string(entry, ['vendor', 'product', 'defaultStatus'])
                || json_extract_string(
                    span, ['version', 'lessThan', 'lessThanOrEqual', 'status', 'versionType'])
                || flatten([json_extract_string(one, ['at', 'status'])
                    FOR one IN json_extract(span, '$.changes[*]')
                        IF json_type(one) = 'OBJECT'])] AS cells
    FROM entries,
        unnest(if(len(spans) > 0, spans, ['{}'::JSON])) WITH ORDINALITY AS s(span, span_no)
)
SELECT cve_id, container_no::INT AS container_no, entry_no::INT AS entry_no,
    span_no::INT AS span_no, cells[1] AS vendor, cells[2] AS product, cells[3] AS default_status,
    cells[4] AS version, cells[5] AS less_than, cells[6] AS less_than_or_equal, cells[7] AS status,
    cells[8] AS version_type,
    coalesce(array_to_string(
        [cells[place] || '=' || cells[place + 1] FOR place IN range(9, len(cells), 2)], ' | '), '')
        AS status_changes
FROM texts
