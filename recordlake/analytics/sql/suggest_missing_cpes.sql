-- uses: decode_cpe
WITH named AS (
    SELECT cve_id, cpes, lower(vendor_list[1]) AS vendor,
        list_distinct([lower(name) FOR name IN product_list]) AS product_names
    FROM stored_facts
    WHERE len(list_distinct([lower(name) FOR name IN vendor_list])) = 1
), votes AS (
    SELECT named.vendor, product_names[1] AS product,
        lower(decode_cpe.vendor || ':' || decode_cpe.product) AS cpe_product,
        count(DISTINCT cve_id) AS supporting_records
    FROM named JOIN decode_cpe USING (cve_id)
    WHERE is_valid AND len(product_names) = 1
    GROUP BY 1, 2, 3
), favourites AS (
    SELECT *, supporting_records / sum(supporting_records) OVER (PARTITION BY vendor, product)
        AS support_share
    FROM votes
    QUALIFY row_number() OVER (
        PARTITION BY vendor, product ORDER BY supporting_records DESC, cpe_product) = 1
)
SELECT *
FROM (SELECT cve_id, vendor, unnest(product_names) AS product FROM named WHERE cpes = '')
JOIN favourites USING (vendor, product)
