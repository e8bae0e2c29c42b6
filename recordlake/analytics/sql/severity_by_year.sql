-- uses: stored_facts
SELECT id_year,
    CASE WHEN coalesce(valid_score, 0) = 0 THEN 'Unrated' WHEN valid_score < 4 THEN 'Low'
        WHEN valid_score < 7 THEN 'Medium' WHEN valid_score < 9 THEN 'High'
        ELSE 'Critical' END AS severity,
    count(*) AS record_count, count(*) FILTER (exploited) AS exploited_count
FROM stored_facts
WHERE id_year IS NOT NULL
GROUP BY ALL
