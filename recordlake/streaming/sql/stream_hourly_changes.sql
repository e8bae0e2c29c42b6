-- uses: timed_batches, delta_log_items
SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS batch_count,
    coalesce(sum(new_ones), 0)::BIGINT AS new_count,
    coalesce(sum(updated_ones), 0)::BIGINT AS updated_count,
    coalesce(sum(len(error_items)), 0)::BIGINT AS error_count
FROM timed_batches
LEFT JOIN (
    SELECT batch_no, count(*) FILTER (list_name = 'new') AS new_ones,
        count(*) FILTER (list_name = 'updated') AS updated_ones
    FROM delta_log_items GROUP BY batch_no
) USING (batch_no)
GROUP BY hour_start
