-- uses: decode_cpe
SELECT * FROM (
    SELECT cve_id, list_contains([lower(name) FOR name IN product_list], 'tessolane gateway')
        AS by_name,
        cve_id IN (SELECT cve_id FROM decode_cpe
            WHERE lower(vendor) = 'brindlewick_systems' AND lower(product) = 'tessolane_gateway')
            AS by_cpe,
        date_published, cvss_base_score, cisa_kev
    FROM stored_facts
)
WHERE by_name OR by_cpe
