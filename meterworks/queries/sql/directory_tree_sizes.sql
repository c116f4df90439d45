WITH contents AS (
    SELECT size_bytes, modified_at,
           unnest(list_transform(range(1, len(string_split(path, '/'))),
                                 lambda n: array_to_string(string_split(path, '/')[:n], '/'))) AS directory
    FROM file_listing WHERE NOT is_dir
)
SELECT path, count(directory) AS file_count, count(*) FILTER (contents.size_bytes = 0) AS empty_files,
       coalesce(sum(contents.size_bytes), 0)::BIGINT AS total_bytes, max(contents.modified_at) AS newest_file_at
FROM file_listing
LEFT JOIN contents ON directory = path
WHERE is_dir
GROUP BY ALL
