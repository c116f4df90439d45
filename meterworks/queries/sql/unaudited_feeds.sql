WITH listed AS (SELECT DISTINCT provider_name AS feed, status FROM provider_roster)
SELECT process, feed,
       CASE status WHEN 'invalid' THEN 'invalid_name' WHEN 'ignored' THEN 'ignored'
                   WHEN 'checked' THEN 'wrong_process' ELSE 'not_listed' END AS reason,
       count(*) AS line_count, min(file_date) AS first_date, max(file_date) AS last_date
FROM usage_lines
ANTI JOIN checked_feeds USING (process, feed)
LEFT JOIN listed USING (feed)
GROUP BY ALL
