WITH expected AS (
    SELECT *, unnest((SELECT list(file_date) FROM watched_days)) AS file_date FROM checked_feeds
)
SELECT *, process || '/' || feed || '/' || strftime(file_date, '%Y%m%d.txt') AS file,
       CASE WHEN 'collectors/' || process || '/' || feed NOT IN (SELECT path FROM file_listing) THEN 'missing_directory'
            WHEN 'collectors/' || file IN (SELECT path FROM file_listing WHERE NOT is_dir) THEN 'present'
            ELSE 'missing_file' END AS file_status
FROM expected
