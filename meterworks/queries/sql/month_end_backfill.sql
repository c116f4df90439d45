SELECT year, period, account_code, detail_uid, load_tracking_uid, usage_start_date, usage_end_date, detail_line,
       num_rus, rus, num_identifiers, identifiers
FROM last_detail_lines
JOIN line_identifier_lists USING (detail_uid, detail_line)
JOIN account_rate_lists USING (year, period, account_code)
