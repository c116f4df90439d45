SELECT process, feed, file_date, line_no,
       CASE WHEN min(go_live) <= DATE '2024-02-29' THEN 'prod' ELSE 'non_prod' END AS route, line
FROM line_regions
GROUP BY process, feed, file_date, line_no, line
