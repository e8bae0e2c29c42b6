-- uses: published_files
SELECT file_path, folder_year, cells.* FROM published_files
