-- uses: stored_facts
SELECT vendor, len(kept) AS product_count,
    coalesce(array_to_string(kept[:50], ' | '), '')
        || if(product_count > 50, ' | …(+' || (product_count - 50) || ')', '') AS products
FROM (
    SELECT vendor, list_filter(named, lambda name, place: list_position(named, name) = place)
        AS kept
    FROM (
        SELECT vendor, flatten(list(product_list ORDER BY natural_key)) AS named
        FROM stored_facts, unnest(vendor_list) AS _(vendor) GROUP BY vendor
    )
)
