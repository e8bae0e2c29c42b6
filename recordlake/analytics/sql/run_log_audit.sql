WITH runs AS (
    SELECT line_no, run.day AS run_day, run.mode AS run_mode,
        try_cast(run.added AS BIGINT) AS added,
        try_cast(run.updated AS BIGINT) AS updated, try_cast(run.removed AS BIGINT) AS removed,
        try_cast(replace(run.total, ',', '') AS BIGINT) AS total_rows, run.note <> '' AS suppressed
    FROM (
        SELECT line_no, regexp_extract(line_text,
            '^- (\d{4}-\d\d-\d\d) · \*\*(full|delta)\*\* · \+(\d+) / ~(\d+) / -(\d+) · '
                || '(\d{1,3}(?:,\d{3})*) total rows( \(per-row log suppressed\))?$',
            ['day', 'mode', 'added', 'updated', 'removed', 'total', 'note']) AS run
        FROM run_log
    )
    WHERE run.day <> ''
)
SELECT * EXCLUDE (deltas),
    total_rows = if(run_mode = 'full', added,
        lag(total_rows) OVER (ORDER BY line_no) + added - removed)
        AS total_ok,
    count(*) FILTER (run_mode = 'full') OVER (PARTITION BY deltas ORDER BY line_no)::INT
        AS full_streak
FROM (SELECT *, count(*) FILTER (run_mode = 'delta') OVER (ORDER BY line_no) AS deltas FROM runs)
