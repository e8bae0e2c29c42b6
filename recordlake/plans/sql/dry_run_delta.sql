-- uses: applied_answers
WITH taken AS (
    SELECT cve_id FROM delta_log_items SEMI JOIN pending_batches USING (batch_no)
    GROUP BY cve_id ORDER BY min((batch_no, list_name, item_no)) LIMIT 100
)
SELECT cve_id, change_type, band AS shard,
    (SELECT count(*) FROM shard_rows) + count(*) FILTER (change_type = 'added') OVER ()
        - count(*) FILTER (change_type = 'removed') OVER () AS total_rows,
    (SELECT saved_cursor FROM current_cursor) AS saved_cursor
FROM applied_answers SEMI JOIN taken USING (cve_id)
WHERE change_type IS NOT NULL
