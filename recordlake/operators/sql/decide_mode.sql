-- uses: load_run_state
SELECT state_no, requested,
    CASE reason WHEN 'requested' THEN requested WHEN 'in_window' THEN 'delta' ELSE 'full' END
        AS run_mode,
    reason
FROM (
    SELECT state_no, requested, (SELECT min(nullif(fetch_time, '')) FROM delta_log) AS oldest,
        shard_count, saved_cursor
    FROM load_run_state, unnest(['auto', 'full', 'delta']) AS _(requested)
), LATERAL (
    SELECT CASE WHEN requested <> 'auto' THEN 'requested'
        WHEN shard_count = 0 THEN 'no_data'
        WHEN coalesce(saved_cursor, '') = '' THEN 'no_cursor'
        WHEN oldest IS NULL THEN 'empty_log'
        WHEN saved_cursor < oldest THEN 'gap'
        ELSE 'in_window' END AS reason
)
