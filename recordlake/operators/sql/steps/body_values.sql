-- The cleaned texts of each body by field, each with a position that gives the document order.
-- uses: body_containers
WITH options AS (
    SELECT body_key, place, option, unnest(json_keys(option)) AS name,
        generate_subscripts(json_keys(option), 1) AS name_no,
        unnest(json_extract_string(option, '$.*')) AS decision
    FROM body_containers,
        unnest(json_extract(
            list_filter(json_extract(container, '$.metrics[*].other'),
                lambda other: (other ->> '$.type') = 'ssvc')[1],
            '$.content.options[*]')) WITH ORDINALITY AS _(option, place)
    WHERE is_enricher
), lists AS (
    SELECT body_key, 0 AS list_no, unnest(['assigner', 'published', 'stated']) AS field,
        [unnest(json_extract_string(doc, ['$.cveMetadata.assignerShortName',
            '$.cveMetadata.datePublished', '$.cveMetadata.dateUpdated']))] AS texts
    FROM bodies
    UNION ALL
    SELECT body_key, 0, unnest(['title', 'vendor', 'product', 'description']), unnest([
        [container ->> '$.title'],
        container ->> '$.affected[*].vendor',
        container ->> '$.affected[*].product',
        [one ->> '$.value' FOR one IN json_extract(container, '$.descriptions[*]')
            IF regexp_matches(one ->> '$.lang', '^[eE][nN]')]])
    FROM body_containers WHERE container_no = 0
    UNION ALL
    SELECT body_key, container_no, unnest(['weakness', 'cpe']), unnest([
        container ->> '$.problemTypes[*].descriptions[*].cweId',
        (container ->> '$.affected[*].cpes[*]')
            || (container ->> '$.cpeApplicability[*].nodes[*].cpeMatch[*].criteria')])
    FROM body_containers
    UNION ALL
    SELECT body_key, row_number() OVER (PARTITION BY body_key ORDER BY place, name_no),
        'ssvc ' || lower(regexp_replace(name,
            '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g')),
        [decision]
    FROM options
)
SELECT body_key, field, [list_no, generate_subscripts(texts, 1)] AS position,
    trim(regexp_replace(coalesce(unnest(texts), ''), '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g')) AS text
FROM lists
