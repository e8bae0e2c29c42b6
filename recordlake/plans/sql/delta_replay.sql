-- uses: delta_refresh
SELECT cve_id, 'updated' AS change_type, cells.date_updated, band AS shard,
    (SELECT count(*) FROM delta_refresh) AS total_rows
FROM applied_answers
WHERE outcome = 'published'
