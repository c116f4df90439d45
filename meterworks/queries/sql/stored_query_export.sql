SELECT array_to_string(list_transform([
           load_tracking_uid::VARCHAR, year::VARCHAR, period::VARCHAR, account_code,
           replace(strftime(usage_start_date, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
           replace(strftime(usage_end_date, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
           rate_code, resource_units::VARCHAR, rate_value::VARCHAR, money_value::VARCHAR,
           strftime(start_date, '%Y%m%d'), strftime(end_date, '%Y%m%d'), rate_table
       ], lambda text: coalesce(text, 'None')), ',') AS line
FROM summaries
WHERE year = 2024 AND period = 2
