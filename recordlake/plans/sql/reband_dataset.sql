-- uses: stored_facts
SELECT cve_id, shard AS old_shard,
    CASE WHEN id_year <= 2017 THEN 'cve_2017_and_before' WHEN id_year <= 2021
        THEN 'cve_2018_to_2021'
        WHEN id_year <= 2024 THEN 'cve_2022_to_2024' WHEN id_year > 2024 THEN 'cve_2025_to_now'
    END AS new_shard
FROM stored_facts
