SELECT server, file_date, start_time, list(DISTINCT feed ORDER BY feed) AS feeds, count(*) AS record_count
FROM parsed_lines
WHERE server <> ''
GROUP BY ALL
HAVING count(DISTINCT feed) > 1
