-- uses: delta_change_file, delta_refresh, full_rebuild, counts_by_year, delta_log_window
-- uses: delta_log_items, pending_batches
WITH failed AS (
    SELECT cve_id, outcome, min((batch_no, list_name, item_no)) AS first_position
    FROM fetch_changed_records JOIN delta_log_items USING (cve_id)
    SEMI JOIN pending_batches USING (batch_no)
    WHERE outcome NOT IN ('published', 'unpublished') GROUP BY ALL
), kinds(kind) AS (VALUES ('added'), ('updated'), ('removed')
), amounts(run_mode, section, item, amount) AS (
    SELECT 'delta', 'total', kind, count(cve_id)
    FROM kinds LEFT JOIN delta_change_file ON change_type = kind GROUP BY kind
    UNION ALL SELECT 'delta', 'total', 'total_rows', count(*) FROM delta_refresh
    UNION ALL SELECT 'delta', 'shard', shard, count(*) FROM delta_refresh GROUP BY shard
    UNION ALL SELECT 'delta', 'errors', 'log', pending_errors FROM delta_log_window
    UNION ALL SELECT 'delta', 'errors', 'fetch', count(*) FROM failed
    UNION ALL SELECT 'full', 'total', kind,
        if(kind = 'added', (SELECT count(id_year) FROM published_files), 0) FROM kinds
    UNION ALL SELECT 'full', 'total', 'total_rows', count(*) FROM full_rebuild
    UNION ALL SELECT 'full', 'shard', shard, count(*) FROM full_rebuild GROUP BY shard
    UNION ALL SELECT 'full', 'year', folder_year::TEXT, published_count FROM counts_by_year
)
SELECT run_mode, section, item, amount::BIGINT AS amount, '' AS detail FROM amounts
UNION ALL
SELECT 'delta', 'failed_sample', cve_id, row_number() OVER (ORDER BY first_position) AS place,
    outcome
FROM failed QUALIFY place <= 2
