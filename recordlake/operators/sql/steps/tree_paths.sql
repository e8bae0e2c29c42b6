-- Every file of the tree. Only a record file has a folder year and a body key.
SELECT *,
    try_cast(regexp_extract(file_path, '(?s)^cves/([0-9]{1,9})/(.*/)?CVE-[^/]*\.json$', 1) AS INT)
        AS folder_year,
    CASE WHEN folder_year IS NOT NULL THEN 'file ' || file_path END AS body_key
FROM record_files
