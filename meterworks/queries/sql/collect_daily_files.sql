SELECT process, feed, file_date, generate_subscripts(lines, 1)::BIGINT AS line_no, unnest(lines) AS line, delivered_at
FROM deliveries
WHERE owed AND is_latest AND file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
