WITH last_runs AS (
    SELECT DISTINCT run_utc, cve_id,
        CASE WHEN cve_id SIMILAR TO '[^-]*-[0-9]{1,9}-[0-9]{1,18}'
            THEN string_split(cve_id, '-')[2:]::BIGINT[] END AS numbers
    FROM change_rows
    QUALIFY run_utc = max(run_utc) OVER (PARTITION BY left(run_utc, 10))
)
SELECT left(run_utc, 10) AS run_day, run_utc, 'changes_' || run_day || '.csv' AS file_name,
    count(*) AS change_count, change_count > 50000 AS suppressed,
    if(suppressed, 0, change_count) AS rows_written,
    if(suppressed, NULL, first(cve_id ORDER BY numbers NULLS LAST, cve_id)) AS first_id,
    if(suppressed, NULL, last(cve_id ORDER BY numbers NULLS LAST, cve_id)) AS last_id
FROM last_runs
GROUP BY run_utc
