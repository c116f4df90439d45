SELECT process, feed, file_date, line, min(arrived_at) AS first_arrived_at
FROM parsed_lines
WHERE fields IS NOT NULL
GROUP BY ALL
