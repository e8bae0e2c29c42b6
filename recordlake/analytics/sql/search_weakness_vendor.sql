-- uses: stored_facts
SELECT cve_id, cwe_ids_all, vendors, title,
    list_contains(weakness_list, 'CWE-416') AND list_contains(vendor_list, 'Quorvath')
        AS exact_match
FROM stored_facts
WHERE contains(cwe_ids_all, 'CWE-416') AND contains(vendors, 'Quorvath')
