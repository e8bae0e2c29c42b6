-- uses: stored_facts
WITH RECURSIVE listings AS (
    SELECT DISTINCT cve_id, lower(unnest(vendor_list)) AS vendor FROM stored_facts
), links AS (
    SELECT DISTINCT one.vendor AS a, other.vendor AS b
    FROM listings AS one JOIN listings AS other USING (cve_id)
), least_reached(vendor, cluster_id) USING KEY (vendor) AS (
    SELECT DISTINCT vendor, vendor FROM listings
    UNION ALL
    SELECT b, min(least_reached.cluster_id)
    FROM least_reached
    JOIN links ON a = least_reached.vendor
    JOIN recurring.least_reached AS known ON known.vendor = b
    WHERE least_reached.cluster_id < known.cluster_id
    GROUP BY b
)
SELECT vendor, cluster_id, cluster_size, cluster_records
FROM least_reached
JOIN (
    SELECT cluster_id, count(DISTINCT vendor) AS cluster_size,
        count(DISTINCT cve_id) AS cluster_records
    FROM least_reached JOIN listings USING (vendor) GROUP BY cluster_id
) USING (cluster_id)
