-- uses: inventory_matches
SELECT install_id, installs.asset_id, kind IS NOT NULL AS matchable, count(cve_id) AS record_count,
    count(*) FILTER (exploited) AS exploited_count, max(valid_score) AS max_score
FROM (SELECT DISTINCT install_id, asset_id, cpe FROM asset_software) AS installs
LEFT JOIN cpe_names USING (cpe)
LEFT JOIN inventory_matches USING (install_id)
GROUP BY ALL
