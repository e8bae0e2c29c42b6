-- uses: stored_facts
SELECT cve_id, row_number() OVER (ORDER BY date_published DESC, cve_id) AS row_no,
    cvss_base_score, products, description_en, date_published
FROM stored_facts
WHERE exploited AND score >= 9 AND date_published >= '2024-01-01'
