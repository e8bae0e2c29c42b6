WITH RECURSIVE mentions AS (
    SELECT cve_id AS a, b
    FROM shard_rows, unnest(regexp_extract_all(description_en, 'CVE-[0-9]{4}-[0-9]+')) AS _(b)
    WHERE b <> cve_id AND b IN (SELECT cve_id FROM shard_rows)
), links AS (
    SELECT a, b FROM mentions UNION SELECT b, a FROM mentions
), least_reached(cve_id, group_id) USING KEY (cve_id) AS (
    SELECT DISTINCT a, a FROM links
    UNION ALL
    SELECT b, min(least_reached.group_id)
    FROM least_reached
    JOIN links ON a = least_reached.cve_id
    JOIN recurring.least_reached AS known ON known.cve_id = b
    WHERE least_reached.group_id < known.group_id
    GROUP BY b
)
SELECT cve_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, link_count
FROM least_reached JOIN (SELECT a AS cve_id, count(*) AS link_count FROM links GROUP BY a)
    USING (cve_id)
