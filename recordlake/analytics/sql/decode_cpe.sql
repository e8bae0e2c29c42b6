-- uses: cpe_names
SELECT cve_id, cpe, kind IS NOT NULL AS is_valid, kind, vendor, product, product_version,
    string_split(cpes, ' | ')[-1] SIMILAR TO '…\(\+[0-9]+\)' AS list_cut
FROM (SELECT cve_id, cpes, unnest(cpe_list) AS cpe FROM stored_facts) LEFT JOIN cpe_names
    USING (cpe)
