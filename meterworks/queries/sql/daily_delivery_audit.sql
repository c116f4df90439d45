WITH processes AS (
    SELECT unnest(['consolidation_backups', 'consolidation_cinder_volume', 'consolidation_nova_compute']) AS process
), located AS (
    SELECT process, 'upload/' || process IN (SELECT path FROM file_listing) AS listed FROM processes
), owners AS (
    SELECT process, NULL AS feed FROM located WHERE NOT listed
    UNION ALL
    SELECT process, split_part(path, '/', 3)
    FROM located JOIN file_listing ON string_split(path, '/')[:-2] = ['upload', process] WHERE listed AND is_dir
), expected AS (
    SELECT *, unnest((SELECT list(file_date) FROM watched_days WHERE file_date < DATE '2024-03-04')) AS file_date
    FROM owners
), described AS (
    SELECT *, if(month(file_date) = 2, 'PREMON', 'CURMON') AS scope,
           if(feed IS NULL, 'missing_directory', 'missing_file') AS kind,
           concat_ws('/', 'upload', process, feed || strftime(file_date, '/%Y%m%d.txt')) AS path
    FROM expected
)
SELECT * FROM described WHERE feed IS NULL OR path NOT IN (SELECT path FROM file_listing WHERE NOT is_dir)
