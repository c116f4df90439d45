WITH exported AS (
    SELECT account_code, count(*) AS export_rows FROM month_end_export GROUP BY ALL
)
SELECT account_code,
       row_number() OVER (PARTITION BY account_code ORDER BY rate_code NULLS LAST, rate_table NULLS LAST)::INT
           AS item_no,
       rate_code, units, mean_rate AS rate, trunc(rates.money, 2)::DECIMAL(28, 2) AS money, export_rows,
       CASE WHEN rate_code IS NULL THEN 'no_rate_code' WHEN units IS NULL THEN 'no_units'
            WHEN mean_rate IS NULL THEN 'no_rate' WHEN rates.money IS NULL THEN 'no_money' ELSE 'ok' END AS status
FROM account_rate_totals AS rates
JOIN exported USING (account_code)
WHERE year = 2024 AND period = 2
