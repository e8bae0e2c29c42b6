-- uses: stored_facts
SELECT cve_id, shard, row_number() OVER (PARTITION BY shard ORDER BY natural_key) AS line_no,
    csv_line
FROM stored_facts
