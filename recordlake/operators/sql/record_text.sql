-- uses: published_files
SELECT file_path, cve_id, assigner_short_name, title, description_en FROM published_files
