-- uses: published_files
SELECT assigner_short_name, count(*) AS record_count,
    count(*) FILTER (theirs.base_score > own.base_score) AS enricher_higher,
    count(*) FILTER (theirs.base_score < own.base_score) AS enricher_lower,
    avg(abs(theirs.base_score - own.base_score)) AS mean_gap
FROM published_files
JOIN best_blocks AS own USING (body_key)
JOIN best_blocks AS theirs USING (body_key)
WHERE own.container_no = 0 AND theirs.is_enricher AND own.base_score + theirs.base_score IS NOT NULL
GROUP BY assigner_short_name
