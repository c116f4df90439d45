SELECT process, feed, file_date, line_no, min(region) AS region, line
FROM line_regions
WHERE go_live <= DATE '2024-03-01'
GROUP BY process, feed, file_date, line_no, line
HAVING min(go_live) > DATE '2024-02-15'
