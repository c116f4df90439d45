SELECT account_code, detail_uid, load_tracking_uid,
       concat_ws(',', year, period, '"' || account_code || '"',
                 strftime(usage_start_date, '%Y%m%d'), strftime(usage_end_date, '%Y%m%d'),
                 detail_line, num_rus, coalesce(rus, 'None'), num_identifiers, identifiers) AS line
FROM month_end_backfill
WHERE year = 2024 AND period = 2 AND contains(identifiers, 'srv-prd')
