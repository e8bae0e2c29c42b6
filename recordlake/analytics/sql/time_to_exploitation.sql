-- uses: stored_facts
SELECT year(published_on)::INT AS published_year, count(*) AS record_count, min(delay) AS min_days,
    median(delay) AS median_days, max(delay) AS max_days,
        count(*) FILTER (delay <= 30) AS within_30_days
FROM (SELECT *, (exploited_on - published_on)::INT AS delay FROM stored_facts)
WHERE exploited AND delay IS NOT NULL
GROUP BY published_year
