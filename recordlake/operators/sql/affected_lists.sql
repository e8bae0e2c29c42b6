-- uses: published_files
SELECT file_path, cve_id, vendors, products, vendor_count, product_count FROM published_files
