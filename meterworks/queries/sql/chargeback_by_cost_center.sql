WITH centers AS (SELECT load_tracking_uid, detail_uid, detail_line, cost_center FROM detail_identifier_columns)
SELECT accounting_start_date, account_code, cost_center, count(*) AS row_count,
       sum(money_value)::DECIMAL(28, 4) AS money
FROM details
LEFT JOIN centers USING (load_tracking_uid, detail_uid, detail_line)
GROUP BY ALL
