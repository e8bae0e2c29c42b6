-- uses: stored_facts
SELECT cve_id, problem, shard
FROM (SELECT *, cve_id IN (SELECT cve_id FROM kev_snapshot) AS listed FROM stored_facts),
LATERAL (VALUES
    ('malformed_id', cve_id NOT SIMILAR TO 'CVE-[0-9]{4}-[0-9]+'),
    ('wrong_shard', band <> shard),
    ('bad_date', published_on IS NULL OR (date_updated <> '' AND updated_on IS NULL)
        OR (kev_date_added <> '' AND exploited_on IS NULL)),
    ('updated_before_published', updated_on < published_on),
    ('bad_score', cvss_base_score <> '' AND valid_score IS NULL),
    ('no_description', description_en = ''),
    ('stale_kev_flag', cisa_kev <> if(listed, '1', '0'))
) AS _(problem, holds)
WHERE holds
