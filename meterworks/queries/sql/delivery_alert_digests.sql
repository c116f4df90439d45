WITH digests AS (
    SELECT process, feed, 'CSR_checker' AS mail_group, count(*) AS finding_count,
           string_agg(if(feed IS NULL, 'The path ' || path || ' does not exist.', 'File not found: ' || path), chr(10)
                      ORDER BY file_date) AS body
    FROM daily_delivery_audit GROUP BY process, feed
)
SELECT process, feed, recipient, finding_count, 'meterworks@meter01.example' AS sender,
       'Daily files are missing from ' || concat_ws('/', process, feed) AS subject, body
FROM digests
LEFT JOIN mail_members USING (mail_group)
