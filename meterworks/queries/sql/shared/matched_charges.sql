SELECT s.*, d.load_tracking_uid AS detail_load_uid, d.detail_uid, d.detail_line, d.money_value AS detail_money
FROM summaries AS s
LEFT JOIN details AS d
  ON s.account_code = d.account_code AND s.rate_code = d.rate_code
 AND s.start_date = d.accounting_start_date AND s.end_date = d.accounting_end_date
 AND s.usage_start_date::DATE = d.start_date::DATE AND s.usage_end_date::DATE = d.end_date::DATE
