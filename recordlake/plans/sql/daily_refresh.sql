-- uses: delta_change_file, delta_refresh, full_rebuild
WITH facts AS (
    SELECT (SELECT count(*) FROM shard_rows) > 0
            AND nullif(saved_cursor, '') >= (SELECT min(nullif(fetch_time, '')) FROM delta_log)
            AS is_delta,
        coalesce((SELECT max(nullif(fetch_time, '')) FROM delta_log), saved_cursor) AS next_cursor
    FROM current_cursor
), runs AS (
    SELECT 'delta' AS run_mode, count(*) FILTER (change_type = 'added') AS added,
        count(*) FILTER (change_type = 'updated') AS updated,
        count(*) FILTER (change_type = 'removed') AS removed,
        (SELECT count(*) FROM delta_refresh) AS total_rows, count(*) > 50000 AS suppressed
    FROM delta_change_file
    UNION ALL
    SELECT 'full', count(id_year), 0, 0, (SELECT count(*) FROM full_rebuild), false
    FROM published_files
)
SELECT runs.*, next_cursor AS saved_cursor,
    (SELECT last(coalesce(nullif(date_released, ''), catalog_version) ORDER BY entry_no)
        FROM kev_catalog) AS kev_catalog_date,
    format('- 2026-10-01 · **{}** · +{} / ~{} / -{} · {:,} total rows{}', run_mode, added, updated,
        removed, total_rows, if(suppressed, ' (per-row log suppressed)', '')) AS log_line
FROM runs JOIN facts ON run_mode = if(is_delta, 'delta', 'full')
