-- uses: delta_refresh, delta_change_file, catalog_entries, current_cursor
WITH changes AS (
    SELECT DISTINCT * FROM change_rows WHERE run_utc[:10] <> '2026-10-01'
    QUALIFY run_utc = max(run_utc) OVER (PARTITION BY run_utc[:10])
    UNION ALL SELECT * FROM delta_change_file
), lines(kind, name, cells) AS (
    SELECT 'shard', shard, list_value(*COLUMNS(* EXCLUDE (shard))) FROM delta_refresh
    UNION ALL
    SELECT 'changes', run_utc[:10], CASE WHEN count(*) OVER (PARTITION BY run_utc[:10]) <= 50000
        THEN [cve_id, change_type, date_updated, shard, run_utc] END
    FROM changes
    UNION ALL SELECT 'changes', '2026-10-01', NULL
)
SELECT kind, name, count(cells) AS row_count,
    coalesce(sum(list_sum([1 + coalesce(
        if(regexp_matches(cell, '[,"\r\n]'), 2 + strlen(replace(cell, '"', '""')), strlen(cell)), 0)
        FOR cell IN cells])), 0)::BIGINT AS data_bytes,
    NULL::TEXT AS saved_cursor
FROM lines GROUP BY kind, name
UNION ALL SELECT 'snapshot', '', count(*), NULL, NULL FROM catalog_entries
UNION ALL
SELECT 'state', '', (SELECT count(*) FROM delta_refresh), NULL,
    coalesce((SELECT max(nullif(fetch_time, '')) FROM delta_log), saved_cursor)
FROM current_cursor
