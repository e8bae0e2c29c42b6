-- The good answers of the pending delta, with their flat rows and the change that each makes.
-- uses: fetch_changed_records, flat_bodies
SELECT cve_id, outcome, cells, band,
    CASE WHEN cve_id IN (SELECT cve_id FROM shard_rows)
        THEN if(outcome = 'published', 'updated', 'removed')
        WHEN outcome = 'published' THEN 'added' END AS change_type
FROM fetch_changed_records JOIN flat_bodies ON body_key = 'fetch ' || fetch_id
WHERE outcome IN ('published', 'unpublished')
