-- uses: shard_stats
SELECT unnest([1, 2, 3, 4]) AS line_no, unnest([
    format('**Total rows:** {:,}  ·  **Shards:** {}  ·  generated 2026-10-01T07:00:00+00:00',
        max(row_count), count(*) - 1),
    '', '| shard | rows | size | years |', '| --- | ---: | ---: | :---: |']) AS line_text
FROM shard_stats
UNION ALL
SELECT (4 + row_number() OVER (ORDER BY shard))::INT,
    format('| `{}` | {:,} | {:.2f} MB | {} |', shard, row_count,
        round_even(byte_count * 100 / 1048576, 0) / 100,
        coalesce(if(year_min = year_max, year_min::VARCHAR, year_min || '–' || year_max), '—'))
FROM shard_stats
WHERE NOT is_total
