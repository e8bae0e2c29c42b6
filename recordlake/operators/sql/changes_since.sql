-- uses: delta_log_items, pending_batches
SELECT cve_id, record_link, batch_no, list_name,
    count(*) OVER (PARTITION BY cve_id) AS announcement_count
FROM delta_log_items SEMI JOIN pending_batches USING (batch_no)
QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY batch_no DESC, list_name DESC,
    item_no DESC) = 1
