-- uses: delta_change_file, delta_refresh
SELECT * FROM delta_change_file
ANTI JOIN (SELECT * FROM shard_rows INTERSECT SELECT * FROM delta_refresh) USING (cve_id)
