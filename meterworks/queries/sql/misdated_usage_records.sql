SELECT process, feed, file_date, line_no, fields[2] AS start_date, start_time,
       start_date <> strftime(file_date, '%Y%m%d') AS wrong_date,
       CASE WHEN hour_start IS NOT NULL THEN 'on_hour'
            WHEN regexp_full_match(start_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'off_hour'
            ELSE 'invalid' END AS time_status
FROM parsed_lines
WHERE fields IS NOT NULL AND (wrong_date OR hour_start IS NULL)
