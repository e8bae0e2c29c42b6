-- uses: stored_facts
SELECT vendor, count(*) AS record_count, count(*) FILTER (exploited) AS exploited_count,
    count(*) FILTER (valid_score >= 9) AS critical_count, avg(valid_score) AS mean_score,
    min(published_on) AS first_published, max(published_on) AS last_published
FROM (
    SELECT DISTINCT cve_id, lower(unnest(vendor_list)) AS vendor, exploited, valid_score,
        published_on
    FROM stored_facts
)
GROUP BY vendor
