WITH docs AS (
    SELECT state_no, coalesce(json_type(try_cast(body AS JSON)) = 'OBJECT', false) AS readable,
        if(readable, body, '{}')::JSON AS doc
    FROM run_states
), texts AS (
    SELECT *, [CASE WHEN json_type(doc, path) = 'VARCHAR' THEN doc ->> path END
        FOR path IN ['$.last_run_utc', '$.last_processed_fetchTime', '$.run_mode_last',
            '$.kev_catalog_date']] AS saved
    FROM docs
)
SELECT state_no, readable,
    CASE WHEN NOT json_exists(doc, '$.schema_version') THEN 1
        WHEN json_type(doc, '$.schema_version') LIKE '%BIGINT'
        THEN try_cast(doc ->> '$.schema_version' AS BIGINT) END AS schema_version,
    saved[1] AS last_run_utc, saved[2] AS saved_cursor, saved[3] AS run_mode_last,
    CASE WHEN NOT json_exists(doc, '$.total_rows') THEN 0
        WHEN json_type(doc, '$.total_rows') LIKE '%BIGINT'
        THEN try_cast(doc ->> '$.total_rows' AS BIGINT) END AS total_rows,
    saved[4] AS kev_catalog_date,
    coalesce(len(json_keys(doc, '$.shards')), 0)::INT AS shard_count,
    coalesce(array_to_string(list_sort([name FOR name IN json_keys(doc) IF name NOT IN (
        'schema_version', 'last_run_utc', 'last_processed_fetchTime', 'run_mode_last',
        'total_rows', 'kev_catalog_date', 'shards')]), ' | '), '') AS unknown_keys
FROM texts
