SELECT batch_no, list_name, item_no::INT AS item_no, fetch_time,
    item.cve_id, item.record_link, item.date_updated
FROM (
    SELECT batch_no, fetch_time, list_name, unnest(items) AS item,
        generate_subscripts(items, 1) AS item_no
    FROM (
        SELECT batch_no, fetch_time, 'new' AS list_name, new_items AS items FROM delta_log
        UNION ALL
        SELECT batch_no, fetch_time, 'updated', updated_items FROM delta_log
    )
)
WHERE item.cve_id <> '' AND item.record_link <> ''
