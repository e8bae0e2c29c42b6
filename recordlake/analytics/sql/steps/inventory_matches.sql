-- Every pair of an installation and a record that match.
-- uses: decode_cpe
SELECT DISTINCT install_id, asset_id, cve_id, exploited, valid_score
FROM asset_software
JOIN cpe_names AS installed USING (cpe)
JOIN decode_cpe AS affected
    ON lower(installed.vendor) = lower(affected.vendor)
    AND lower(installed.product) = lower(affected.product)
    AND (lower(installed.product_version) = lower(affected.product_version)
        OR '*' IN (installed.product_version, affected.product_version))
JOIN stored_facts USING (cve_id)
