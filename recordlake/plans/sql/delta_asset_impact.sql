-- uses: delta_refresh
WITH named AS (
    SELECT *, [lower(field) FOR field IN string_split(replace(cpe, '\:', chr(1)), ':')] AS fields
    FROM (
        SELECT * EXCLUDE (cpes), unnest(string_split(cpes, ' | ')) AS cpe
        FROM (SELECT *, false AS is_after FROM shard_rows UNION ALL SELECT *, true FROM delta_refresh)
        UNION ALL BY NAME
        SELECT install_id, asset_id, cpe FROM asset_software
    )
    WHERE starts_with(cpe, 'cpe:2.3:') AND len(fields) >= 6
), pairs AS (
    SELECT installed.install_id, installed.asset_id, affected.cve_id,
        bool_or(NOT affected.is_after) AS was, bool_or(affected.is_after) AS is_now,
        bool_or(NOT affected.is_after AND affected.cisa_kev = '1') AS was_exploited,
        bool_or(affected.is_after AND affected.cisa_kev = '1') AS is_exploited,
        max(try_cast(affected.cvss_base_score AS DOUBLE)) FILTER (
            affected.is_after AND affected.cvss_base_score SIMILAR TO '[0-9]+(\.[0-9]+)?') AS score
    FROM named AS installed JOIN named AS affected ON installed.fields[4:5] = affected.fields[4:5]
    WHERE installed.install_id IS NOT NULL AND affected.cve_id IS NOT NULL
        AND (installed.fields[6] IN ('*', affected.fields[6]) OR affected.fields[6] = '*')
    GROUP BY ALL
)
SELECT install_id, asset_id,
    count(*) FILTER (is_now AND NOT was) AS gained_count,
    count(*) FILTER (was AND NOT is_now) AS lost_count,
    count(*) FILTER (is_exploited AND NOT was_exploited) AS newly_exploited_count,
    first(cve_id ORDER BY is_exploited DESC, if(score <= 10, score, -1) DESC, cve_id)
        FILTER (NOT was OR is_exploited AND NOT was_exploited) AS urgent_id
FROM pairs GROUP BY install_id, asset_id
HAVING gained_count + lost_count + newly_exploited_count > 0
