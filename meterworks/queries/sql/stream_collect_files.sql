SELECT process, feed, file_date, delivered_at, len(lines) AS line_count,
       coalesce(strlen(array_to_string(lines, '')), 0) AS line_bytes
FROM deliveries
WHERE owed AND is_latest AND file_date IS NOT NULL
