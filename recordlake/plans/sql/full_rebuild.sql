-- uses: published_files
SELECT cells.*, band AS shard
FROM published_files
WHERE id_year IS NOT NULL
QUALIFY file_path = max(file_path) OVER (PARTITION BY cve_id)
