-- The stored rows, with the values that their text cells stand for.
SELECT *,
    CASE WHEN split_part(cve_id, '-', 2) SIMILAR TO '[0-9]{1,9}'
        THEN split_part(cve_id, '-', 2)::INT END AS id_year,
    CASE WHEN id_year <= 2022 THEN 'cve_2022_and_before'
        WHEN id_year <= 2025 THEN 'cve_2023_to_2025'
        WHEN id_year > 2025 THEN 'cve_2026_to_now' END AS band,
    CASE WHEN cve_id SIMILAR TO '[^-]*-[0-9]{1,9}-[0-9]{1,18}'
        THEN {late: 0, year: id_year, number: split_part(cve_id, '-', 3)::BIGINT, id: cve_id}
        ELSE {late: 1, year: 0, number: 0, id: cve_id} END AS natural_key,
    cisa_kev = '1' AS exploited,
    CASE WHEN cvss_base_score SIMILAR TO '[0-9]+(\.[0-9]+)?' THEN cvss_base_score::DOUBLE END
        AS score,
    CASE WHEN score <= 10 THEN score END AS valid_score,
    dates[1] AS published_on, dates[2] AS updated_on, dates[3] AS exploited_on,
    lists[1] AS weakness_list, lists[2] AS vendor_list, lists[3] AS product_list,
        lists[4] AS cpe_list
FROM (
    SELECT *,
        [CASE WHEN cell SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND cell > '0001'
            THEN try_cast(cell AS DATE) END
            FOR cell IN [date_published, date_updated, kev_date_added]] AS dates,
        [list_filter(pieces, lambda piece, place:
                list_position(pieces, piece) = place AND piece NOT SIMILAR TO '(…\(\+[0-9]+\))?')
            FOR pieces IN [string_split(cell, ' | ')
                FOR cell IN [cwe_ids_all, vendors, products, cpes]]
        ] AS lists,
        array_to_string([
            if(regexp_matches(cell, '[,"\r\n]'), '"' || replace(cell, '"', '""') || '"', cell)
            FOR cell IN [cve_id, assigner_short_name, date_published, date_updated, title,
                description_en, cvss_version, cvss_base_score, cvss_vector, cvss_source,
                    cwe_ids_all,
                cisa_kev, kev_date_added, ssvc_exploitation, ssvc_automatable,
                    ssvc_technical_impact,
                vendors, products, cpes]], ',') AS csv_line
    FROM shard_rows
)
