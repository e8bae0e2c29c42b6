-- The preferred score block of each container that has one.
-- uses: body_containers
SELECT body_key, container_no, short_name, is_enricher, block_key,
    json_extract(metric, '$.' || block_key) AS block,
    CASE WHEN json_type(block, '$.baseScore') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (block ->> '$.baseScore')::DOUBLE END AS base_score,
    trim(regexp_replace(coalesce(block ->> '$.vectorString', ''),
        '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g')) AS cvss_vector,
    count(*) OVER (PARTITION BY body_key, container_no) AS block_count
FROM body_containers,
    unnest(json_extract(container, '$.metrics[*]')) WITH ORDINALITY AS metrics(metric, place),
    unnest(['cvssV4_0', 'cvssV3_1', 'cvssV3_0', 'cvssV2_0']) AS keys(block_key)
WHERE (block ->> '$.baseScore') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY body_key, container_no ORDER BY block_key DESC, place) = 1
