-- The published records of the tree with their flat rows.
-- uses: tree_paths, flat_bodies
SELECT file_path, folder_year, flat_bodies.*, cells.*
FROM tree_paths JOIN flat_bodies USING (body_key)
WHERE state = 'PUBLISHED'
