-- uses: cpe_names
WITH cpe_terms AS (
    SELECT cpe, lower(vendor || ':' || product) AS term FROM cpe_names
), listed AS (
    SELECT 'name' AS kind, lower(value) AS term, cve_id
    FROM shard_rows, unnest(string_split(products, ' | ')) AS _(value)
    WHERE value NOT SIMILAR TO '(…\(\+[0-9]+\))?'
    UNION
    SELECT 'cpe', term, cve_id
    FROM (SELECT cve_id, unnest(string_split(cpes, ' | ')) AS cpe FROM shard_rows)
    JOIN cpe_terms USING (cpe)
), installed AS (
    SELECT 'name' AS kind, lower(product) AS term FROM asset_software
    UNION
    SELECT 'cpe', term FROM asset_software JOIN cpe_terms USING (cpe)
)
SELECT kind, term, cve_id FROM listed JOIN installed USING (kind, term)
