-- uses: timed_batches, delta_log_items
WITH gaps AS (
    SELECT cve_id, logged_at,
        logged_at - lag(logged_at) OVER (PARTITION BY cve_id ORDER BY logged_at) AS gap
    FROM delta_log_items JOIN timed_batches USING (batch_no)
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 MINUTES)
        OVER (PARTITION BY cve_id ORDER BY logged_at) AS burst_no
    FROM gaps
)
SELECT cve_id, min(logged_at) AS burst_start, max(logged_at) AS burst_end,
    count(*) AS announcement_count
FROM numbered
GROUP BY cve_id, burst_no
