SELECT * REPLACE (rtrim(account_code, ' ') AS account_code, rtrim(rate_code, ' ') AS rate_code,
                  rtrim(rate_table, ' ') AS rate_table)
FROM bill_summary
