-- uses: stored_facts
WITH shards AS (
    SELECT shard, count(*) AS row_count,
        sum(strlen(csv_line) + 1)::BIGINT + (SELECT sum(strlen(column_name) + 1)::BIGINT
            FROM (DESCRIBE shard_rows) WHERE column_name <> 'shard') AS byte_count,
        min(id_year) AS year_min, max(id_year) AS year_max
    FROM stored_facts GROUP BY shard
)
SELECT false AS is_total, *, byte_count > 94371840 AS oversize FROM shards
UNION ALL
SELECT true, 'TOTAL', coalesce(sum(row_count), 0)::BIGINT, coalesce(sum(byte_count), 0)::BIGINT,
    min(year_min), max(year_max), false
FROM shards
