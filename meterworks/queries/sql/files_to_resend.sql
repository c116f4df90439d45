SELECT d.process, d.feed, d.file_date, delivered_at, count(*) AS unsent_lines, max(arrived_at) AS last_arrived_at
FROM deliveries AS d
JOIN usage_lines AS u ON d.process = 'consolidation_' || u.process AND d.feed = u.feed AND d.file_date = u.file_date
WHERE is_latest AND arrived_at > delivered_at
GROUP BY ALL
