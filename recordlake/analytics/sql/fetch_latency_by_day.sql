-- uses: timed_batches, delta_log_items, checked_fetches
SELECT logged_at::DATE AS announced_on, count(*) AS announced,
    count(*) - count(waited) AS never_fetched, median(waited) AS median_minutes,
    max(waited) AS max_minutes
FROM (
    SELECT logged_at, (epoch_us(min(fetched_at)) - epoch_us(logged_at)) // 60000000 AS waited
    FROM delta_log_items AS items
    JOIN timed_batches USING (batch_no)
    LEFT JOIN checked_fetches
        ON is_good AND checked_fetches.cve_id = items.cve_id AND fetched_at >= logged_at
    GROUP BY items.cve_id, logged_at
)
GROUP BY announced_on
