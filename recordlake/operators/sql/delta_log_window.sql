-- uses: pending_batches, delta_log_items
SELECT min(nullif(fetch_time, '')) AS oldest, max(nullif(fetch_time, '')) AS newest,
    count(*) AS batch_count,
    (SELECT count(*) FROM pending_batches) AS pending_batches,
    (SELECT count(*) FROM delta_log_items SEMI JOIN pending_batches USING (batch_no))
        AS pending_announcements,
    (SELECT coalesce(sum(len(error_items)), 0)::BIGINT FROM pending_batches) AS pending_errors
FROM delta_log
