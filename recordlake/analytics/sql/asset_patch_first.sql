-- uses: inventory_matches
SELECT asset_id,
    row_number() OVER (PARTITION BY asset_id
        ORDER BY exploited DESC, valid_score DESC NULLS LAST, cve_id)::INT AS place,
    cve_id, exploited, valid_score AS score
FROM (SELECT DISTINCT * EXCLUDE (install_id) FROM inventory_matches WHERE asset_id IS NOT NULL)
QUALIFY place <= 3
