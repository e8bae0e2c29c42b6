-- uses: tree_paths, flat_bodies
SELECT file_path, state, cells.* FROM tree_paths JOIN flat_bodies USING (body_key)
