-- uses: delta_log_items
SELECT cve_id, last(record_link ORDER BY batch_no, list_name, item_no) AS record_link,
    max(batch_no) AS batch_no, max(nullif(fetch_time, '')) AS newest_fetch_time,
    count(*) AS announcement_count, bool_or(list_name = 'new') AS ever_new
FROM delta_log_items
GROUP BY cve_id
