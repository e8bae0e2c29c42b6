-- uses: delta_log_items
SELECT trim(regexp_replace(coalesce(item.message, ''), '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g'))
        AS message,
    count(*) AS error_count,
    count(*) FILTER (item.cve_id <> '' AND NOT EXISTS (
        SELECT * FROM delta_log_items WHERE cve_id = item.cve_id AND fetch_time > reported
    )) AS open_count,
    min(reported) AS first_reported, max(reported) AS last_reported
FROM (SELECT nullif(fetch_time, '') AS reported, unnest(error_items) AS item FROM delta_log)
GROUP BY message
