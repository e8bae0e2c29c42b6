-- The fields of every valid CPE name in the dataset or the inventory.
-- uses: stored_facts
SELECT cpe, fields[3] AS kind, fields[4] AS vendor, fields[5] AS product,
    fields[6] AS product_version
FROM (
    SELECT cpe, [replace(field, chr(1), '\:')
        FOR field IN string_split(replace(cpe, '\:', chr(1)), ':')] AS fields
    FROM (SELECT unnest(cpe_list) AS cpe FROM stored_facts UNION SELECT cpe FROM asset_software)
)
WHERE starts_with(cpe, 'cpe:2.3:') AND len(fields) >= 6
