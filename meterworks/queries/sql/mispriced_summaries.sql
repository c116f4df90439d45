SELECT load_tracking_uid, year, period, account_code, rate_code, usage_start_date, money_value,
       round(resource_units::DECIMAL(20, 5) * rate_value, 4)::DECIMAL(28, 4) AS expected_money,
       (money_value - expected_money)::DECIMAL(29, 4) AS difference
FROM summaries
WHERE abs(difference) > 0.01
