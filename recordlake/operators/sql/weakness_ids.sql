-- uses: published_files
SELECT file_path, cve_id, cwe_ids_all, weakness_count FROM published_files
