-- uses: stored_facts
SELECT cve_id, assigner_short_name, published_on AS date_published, updated_on AS date_updated,
    title, description_en, cvss_version, score AS cvss_base_score, cvss_vector, cvss_source,
    weakness_list AS cwe_ids_all,
    CASE WHEN cisa_kev SIMILAR TO '[0-9]{1,18}' THEN cisa_kev::BIGINT END AS cisa_kev,
    exploited_on AS kev_date_added, ssvc_exploitation, ssvc_automatable, ssvc_technical_impact,
    vendor_list AS vendors, product_list AS products, cpe_list AS cpes,
    if(stored_facts.date_updated = '', published_on, updated_on) AS last_changed, shard
FROM stored_facts
