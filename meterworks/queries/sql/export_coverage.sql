WITH billed AS (
    SELECT account_code, coalesce(sum(money_value), 0)::DECIMAL(28, 4) AS money
    FROM summaries WHERE year = 2024 AND period = 2 GROUP BY ALL
), counted AS (
    SELECT account_code, money, count(line) AS export_rows
    FROM billed LEFT JOIN month_end_export USING (account_code) GROUP BY ALL
)
SELECT *,
       CASE WHEN export_rows > 1 THEN 'exported_repeatedly'
            WHEN export_rows = 1 THEN 'exported_once'
            WHEN account_code IN (SELECT account_code FROM month_end_backfill WHERE year = 2024 AND period = 2)
            THEN 'filtered_out'
            WHEN account_code IN (SELECT account_code FROM last_detail_lines WHERE year = 2024 AND period = 2)
            THEN 'no_identifiers'
            ELSE 'no_detail' END AS status,
       (money * (export_rows - 1)::INT)::DECIMAL(38, 4) AS export_error
FROM counted
