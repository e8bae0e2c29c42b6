-- uses: run_log_audit, changes_by_day
SELECT run_day, added AS logged_added, updated AS logged_updated, removed AS logged_removed,
    coalesce(filed[1], 0) AS filed_added, coalesce(filed[2], 0) AS filed_updated,
    coalesce(filed[3], 0) AS filed_removed,
    CASE WHEN line_no IS NULL THEN 'no_log' WHEN run_mode = 'full' OR suppressed THEN 'not_itemized'
        WHEN (added, updated, removed) = (filed_added, filed_updated, filed_removed) THEN 'match'
        WHEN filed IS NULL THEN 'no_file' ELSE 'mismatch' END AS status
FROM (SELECT * FROM run_log_audit QUALIFY line_no = max(line_no) OVER (PARTITION BY run_day))
FULL JOIN (
    SELECT run_day, [sum(added), sum(updated), sum(removed)]::BIGINT[] AS filed
    FROM changes_by_day GROUP BY run_day
) USING (run_day)
