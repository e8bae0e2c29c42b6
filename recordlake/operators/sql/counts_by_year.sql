-- uses: tree_paths, bodies
SELECT folder_year, count(*) AS published_count
FROM tree_paths JOIN bodies USING (body_key)
WHERE state = 'PUBLISHED'
GROUP BY folder_year
