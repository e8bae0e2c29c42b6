-- uses: published_files, body_containers
WITH kept AS (
    SELECT cve_id, body_key FROM published_files WHERE id_year IS NOT NULL
    QUALIFY file_path = max(file_path) OVER (PARTITION BY cve_id)
), listings AS (
    SELECT cve_id, container_no,
        [trim(regexp_replace(coalesce(text, ''), '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g'))
            FOR text IN [link ->> '$.url'] || (link ->> '$.tags[*]')] AS texts
    FROM kept JOIN body_containers USING (body_key),
        unnest(json_extract(container, '$.references[*]')) AS _(link)
)
SELECT cve_id, texts[1] AS url, min(container_no) = 0 AS from_cna,
    count(DISTINCT container_no)::INT AS container_count,
    coalesce(array_to_string(list_sort(list_distinct(
        [nullif(tag, '') FOR tag IN flatten(list(texts[2:]))])), ' | '), '') AS tags
FROM listings WHERE texts[1] <> '' GROUP BY cve_id, url
