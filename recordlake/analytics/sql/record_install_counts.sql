-- uses: inventory_matches
SELECT cve_id, exploited, valid_score AS score, count(*) AS install_count
FROM inventory_matches
GROUP BY ALL
