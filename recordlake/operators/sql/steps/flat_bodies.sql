-- The flat row of each body, with the sizes of its lists.
-- uses: body_values, best_blocks, catalog_entries
WITH marked AS (
    SELECT *, text <> '' AND position = min(position) OVER (PARTITION BY body_key, field, text)
        AS is_new
    FROM body_values
), gathered AS (
    SELECT body_key,
        max(text) FILTER (field = 'assigner') AS assigner_short_name,
        split_part(max(text) FILTER (field = 'published'), 'T', 1) AS date_published,
        split_part(max(text) FILTER (field = 'stated'), 'T', 1) AS stated_day,
        max(text) FILTER (field = 'title') AS title,
        list(text ORDER BY position) FILTER (field = 'description' AND text <> '') AS english,
        list(text ORDER BY position)
            FILTER (field = 'weakness' AND is_new AND text SIMILAR TO 'CWE-[0-9]+') AS weaknesses,
        list(text ORDER BY position)
            FILTER (field = 'vendor' AND is_new AND lower(text) <> 'n/a') AS vendor_list,
        list(text ORDER BY position)
            FILTER (field = 'product' AND is_new AND lower(text) <> 'n/a') AS product_list,
        list(text ORDER BY position) FILTER (field = 'cpe' AND is_new) AS cpe_list,
        last(text ORDER BY position) FILTER (field = 'ssvc exploitation') AS exploitation,
        last(text ORDER BY position) FILTER (field = 'ssvc automatable') AS automatable,
        last(text ORDER BY position) FILTER (field = 'ssvc technical impact') AS impact
    FROM marked GROUP BY body_key
), days AS (
    SELECT body_key, nullif(max(update_day), '') AS publisher_day
    FROM body_containers WHERE NOT is_migration GROUP BY body_key
), chosen AS (
    SELECT * FROM best_blocks WHERE container_no = 0 OR is_enricher
    QUALIFY row_number() OVER (PARTITION BY body_key ORDER BY container_no) = 1
)
SELECT body_key, state, id_year, band, stated_day, publisher_day,
    coalesce(len(weaknesses), 0)::INT AS weakness_count,
    coalesce(len(vendor_list), 0)::INT AS vendor_count,
    coalesce(len(product_list), 0)::INT AS product_count,
    coalesce(len(cpe_list), 0)::INT AS cpe_count,
    {
        cve_id: cve_id,
        assigner_short_name: assigner_short_name,
        date_published: date_published,
        date_updated: coalesce(nullif(coalesce(publisher_day, stated_day), date_published), ''),
        title: title,
        description_en: coalesce(array_to_string(english, ' '), ''),
        cvss_version: trim(regexp_replace(
            coalesce(nullif(block ->> '$.version', ''), replace(block_key[6:], '_', '.'), ''),
            '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g')),
        cvss_base_score: coalesce(block ->> '$.baseScore', ''),
        cvss_vector: coalesce(cvss_vector, ''),
        cvss_source: CASE WHEN container_no = 0 THEN 'cna' WHEN is_enricher THEN 'cisa-adp'
            ELSE '' END,
        cwe_ids_all: coalesce(array_to_string(weaknesses, ' | '), ''),
        cisa_kev: if(listed_on IS NULL, '0', '1'),
        kev_date_added: coalesce(listed_on, ''),
        ssvc_exploitation: coalesce(exploitation, ''),
        ssvc_automatable: coalesce(automatable, ''),
        ssvc_technical_impact: coalesce(impact, ''),
        vendors: coalesce(array_to_string(vendor_list, ' | '), ''),
        products: coalesce(array_to_string(product_list, ' | '), ''),
        cpes: coalesce(array_to_string(cpe_list[:50], ' | '), '')
            || if(cpe_count > 50, ' | …(+' || (cpe_count - 50) || ')', '')
    } AS cells
FROM bodies
JOIN gathered USING (body_key)
JOIN days USING (body_key)
LEFT JOIN chosen USING (body_key)
LEFT JOIN catalog_entries USING (cve_id)
