-- uses: stored_facts
WITH years AS (
    SELECT id_year, count(*) AS row_count, sum(strlen(csv_line) + 1) AS byte_count
    FROM stored_facts WHERE id_year IS NOT NULL GROUP BY id_year
), layouts AS (
    SELECT low.id_year AS a, high.id_year AS b,
        CASE WHEN years.id_year <= a THEN format('cve_{}_and_before', a)
            WHEN years.id_year <= b THEN format('cve_{}_to_{}', a + 1, b)
            ELSE format('cve_{}_to_now', b + 1) END AS shard,
        sum(years.row_count)::BIGINT AS row_count, sum(years.byte_count)::BIGINT AS byte_count
    FROM years AS low
    JOIN years AS high ON low.id_year < high.id_year
    JOIN years ON high.id_year < (SELECT max(id_year) FROM years)
    GROUP BY ALL
)
SELECT shard, row_count, byte_count
FROM layouts
SEMI JOIN (SELECT a, b FROM layouts GROUP BY a, b ORDER BY max(byte_count), a, b LIMIT 1)
    USING (a, b)
