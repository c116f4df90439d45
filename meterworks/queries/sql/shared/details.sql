SELECT * REPLACE (rtrim(account_code, ' ') AS account_code, rtrim(rate_code, ' ') AS rate_code)
FROM bill_detail
