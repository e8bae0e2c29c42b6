-- uses: published_files
SELECT folder_year, count(*) AS published_count, count(*) FILTER (stamped) AS stamped_count,
    count(*) FILTER (stamped AND publisher_day < stated_day) AS buried_count,
    stamped_count / published_count AS stamped_share
FROM (
    SELECT *, stated_day <> '' AND EXISTS (
        SELECT * FROM body_containers AS adp
        WHERE adp.body_key = published_files.body_key AND is_migration AND update_day = stated_day
    ) AS stamped
    FROM published_files
)
GROUP BY folder_year
