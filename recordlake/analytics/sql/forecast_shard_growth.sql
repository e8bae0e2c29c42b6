-- uses: changes_by_day
WITH points AS (
    SELECT shard, try_cast(run_day AS DATE) - DATE '1970-01-01' AS x,
        sum(net_rows) OVER (PARTITION BY shard ORDER BY run_day) AS y
    FROM changes_by_day
    WHERE run_day SIMILAR TO '\d{4}-\d\d-\d\d' AND run_day > '0001' AND x IS NOT NULL
)
SELECT shard, row_count, count(x) AS point_count,
    CASE WHEN point_count > 1 THEN regr_slope(y, x) END AS rows_per_day,
    row_count + 365 * rows_per_day AS rows_in_a_year
FROM (SELECT shard, count(*) AS row_count FROM shard_rows GROUP BY shard) LEFT JOIN points
    USING (shard)
GROUP BY shard, row_count
