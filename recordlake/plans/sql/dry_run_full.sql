-- uses: published_files, current_cursor
SELECT cells.*, band AS shard, (SELECT saved_cursor FROM current_cursor) AS saved_cursor
FROM (SELECT * FROM published_files
WHERE id_year IS NOT NULL ORDER BY folder_year, file_path LIMIT 2000)
QUALIFY file_path = max(file_path) OVER (PARTITION BY cve_id)
