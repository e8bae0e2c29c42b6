-- uses: timed_batches, delta_log_items, checked_fetches
SELECT DISTINCT cve_id, logged_at AS announced_at
FROM delta_log_items JOIN timed_batches USING (batch_no)
WHERE NOT EXISTS (
    SELECT * FROM checked_fetches
    WHERE is_good AND checked_fetches.cve_id = delta_log_items.cve_id
        AND fetched_at BETWEEN logged_at AND logged_at + INTERVAL 60 MINUTES
)
