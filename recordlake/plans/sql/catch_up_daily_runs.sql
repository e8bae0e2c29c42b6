-- uses: checked_fetches
WITH daily AS (
    SELECT cve_id, fetched_at::DATE AS run_day,
        last(outcome = 'published' ORDER BY fetched_at, fetch_id) AS present
    FROM checked_fetches WHERE is_good GROUP BY cve_id, run_day
), moves AS (
    SELECT *, coalesce(lag(present) OVER (PARTITION BY cve_id ORDER BY run_day),
        cve_id IN (SELECT cve_id FROM shard_rows)) AS was_present
    FROM daily
), runs AS (
    SELECT run_day, count(*) FILTER (present AND NOT was_present) AS added,
        count(*) FILTER (present AND was_present) AS updated,
        count(*) FILTER (was_present AND NOT present) AS removed
    FROM moves GROUP BY run_day
)
SELECT *, ((SELECT count(*) FROM shard_rows) + sum(added - removed) OVER (ORDER BY run_day))::BIGINT
    AS total_rows
FROM runs
