SELECT load_tracking_uid, account_code, rate_table, usage_start_date, usage_end_date, money_value,
       detail_load_uid, detail_uid, detail_line, detail_money
FROM matched_charges
WHERE year = 2024 AND period = 2 AND account_code LIKE '%_web%' AND rate_code = 'VCPUHR'
