-- The cna (number 0) and the adps of each body, without junk.
-- uses: bodies
SELECT *,
    coalesce(container ->> '$.providerMetadata.shortName', '') AS short_name,
    split_part(trim(regexp_replace(coalesce(container ->> '$.providerMetadata.dateUpdated', ''),
        '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g')), 'T', 1) AS update_day,
    container_no > 0 AND short_name = 'CVE' AS is_migration,
    container_no = min(container_no) FILTER (container_no > 0 AND short_name = 'CISA-ADP')
        OVER (PARTITION BY body_key) AS is_enricher
FROM (
    SELECT body_key, 0 AS container_no, json_extract(doc, '$.containers.cna') AS container
    FROM bodies
    UNION ALL
    SELECT body_key, row_number() OVER (PARTITION BY body_key ORDER BY place), adp
    FROM bodies, unnest(json_extract(doc, '$.containers.adp[*]')) WITH ORDINALITY AS _(adp, place)
    WHERE json_type(adp) = 'OBJECT'
)
