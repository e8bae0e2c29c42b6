SELECT assigner_short_name, count(*) AS record_count,
    count(*) FILTER (cvss_source = 'cna') AS own_scores,
    count(*) FILTER (cvss_source = 'cisa-adp') AS enricher_scores,
    count(nullif(cwe_ids_all, '')) AS with_weakness, count(nullif(vendors, '')) AS with_vendor,
    count(nullif(cpes, '')) AS with_cpe,
    count(nullif(ssvc_exploitation || ssvc_automatable || ssvc_technical_impact, ''))
        AS with_triage,
    count(*) FILTER ('' NOT IN (cvss_base_score, cwe_ids_all, vendors, cpes)) / count(*)
        AS complete_share
FROM shard_rows
GROUP BY assigner_short_name
