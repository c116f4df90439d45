SELECT 'missing_hour' AS kind, process, feed, hour_start::DATE AS file_date,
       strftime(hour_start, '%H:%M:%S') AS start_time, NULL::BIGINT AS line_no
FROM feed_hours WHERE NOT covered
UNION ALL BY NAME
SELECT file_status AS kind, process, feed, file_date FROM feed_days WHERE file_status <> 'present'
UNION ALL BY NAME
SELECT problem AS kind, process, feed, file_date, line_no
FROM parsed_lines JOIN feed_days USING (process, feed, file_date) WHERE problem IS NOT NULL
UNION ALL BY NAME
SELECT 'malformed_input' AS kind, line_no FROM provider_roster WHERE status = 'malformed'
UNION ALL BY NAME
SELECT DISTINCT 'invalid_provider' AS kind, provider_name AS feed FROM provider_roster WHERE status = 'invalid'
UNION ALL BY NAME
SELECT 'no_providers' AS kind FROM provider_roster HAVING count(provider_name) = 0
