-- uses: delta_refresh
WITH listed AS (
    SELECT is_after, cve_id, kind, value,
        [replace(field, chr(1), '\:')
            FOR field IN string_split(replace(value, '\:', chr(1)), ':')] AS fields
    FROM (
        SELECT false AS is_after, cve_id, products AS name, cpes AS cpe FROM shard_rows
        UNION ALL SELECT true, cve_id, products, cpes FROM delta_refresh
    ) UNPIVOT (cell FOR kind IN (name, cpe)), unnest(string_split(cell, ' | ')) AS _(value)
    WHERE value NOT SIMILAR TO '(…\(\+[0-9]+\))?'
)
SELECT kind, lower(if(kind = 'name', value, fields[4] || ':' || fields[5])) AS term, cve_id,
    bool_and(is_after) AS is_new
FROM listed WHERE kind = 'name' OR starts_with(value, 'cpe:2.3:') AND len(fields) >= 6
GROUP BY ALL HAVING bool_or(is_after)
