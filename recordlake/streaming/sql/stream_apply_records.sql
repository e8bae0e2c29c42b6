-- uses: checked_fetches, flat_bodies
WITH deciding AS (
    SELECT * FROM checked_fetches WHERE is_good
    QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT cells.*, band AS shard FROM deciding JOIN flat_bodies USING (body_key)
WHERE outcome = 'published'
UNION ALL
SELECT * FROM shard_rows ANTI JOIN deciding USING (cve_id)
