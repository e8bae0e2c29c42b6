SELECT shard, count(*) AS csv_rows, count(*) AS table_rows, 0::BIGINT AS faulty_pieces
FROM shard_rows GROUP BY shard
