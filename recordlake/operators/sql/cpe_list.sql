-- uses: published_files
SELECT file_path, cve_id, cpes, cpe_count FROM published_files
