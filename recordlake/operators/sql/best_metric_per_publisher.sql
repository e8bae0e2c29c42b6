-- uses: tree_paths, best_blocks
SELECT file_path, container_no::INT AS container_no, short_name, block_key, base_score, cvss_vector,
    block_count::INT AS block_count
FROM tree_paths JOIN bodies USING (body_key) JOIN best_blocks USING (body_key)
WHERE state = 'PUBLISHED'
