SELECT left(run_utc, 10) AS run_day, shard, count(*) FILTER (change_type = 'added') AS added,
    count(*) FILTER (change_type = 'updated') AS updated,
    count(*) FILTER (change_type = 'removed') AS removed, added - removed AS net_rows
FROM (SELECT DISTINCT * FROM change_rows)
GROUP BY run_day, shard
