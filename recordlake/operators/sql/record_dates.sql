-- uses: published_files
SELECT file_path, cve_id, date_published, date_updated FROM published_files
