-- uses: delta_refresh
SELECT cve_id, column_name, old_value, new_value
FROM (UNPIVOT shard_rows ON COLUMNS(* EXCLUDE (cve_id)) INTO NAME column_name VALUE old_value)
JOIN (UNPIVOT delta_refresh ON COLUMNS(* EXCLUDE (cve_id)) INTO NAME column_name VALUE new_value)
    USING (cve_id, column_name)
WHERE old_value <> new_value AND column_name <> 'shard'
