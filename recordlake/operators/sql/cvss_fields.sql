-- uses: published_files
SELECT file_path, cve_id, cvss_version, cvss_base_score, cvss_vector, cvss_source
FROM published_files
