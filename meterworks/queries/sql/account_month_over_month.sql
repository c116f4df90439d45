WITH monthly AS (
    SELECT year, period, account_code, coalesce(sum(money_value), 0) AS amount
    FROM summaries WHERE account_code IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT months.year, months.period, account_code, amount
    FROM (SELECT DISTINCT year, period FROM monthly) AS months
    JOIN monthly ON monthly.year = months.year - (months.period = 1)::INT
                AND monthly.period = CASE WHEN months.period = 1 THEN 12 ELSE months.period - 1 END
)
SELECT year, period, account_code,
       coalesce(monthly.amount, 0)::DECIMAL(28, 4) AS money,
       coalesce(earlier.amount, 0)::DECIMAL(28, 4) AS previous_money,
       (money - previous_money)::DECIMAL(29, 4) AS change,
       CASE WHEN earlier.amount IS NULL THEN 'new' WHEN monthly.amount IS NULL THEN 'gone' ELSE 'kept' END AS status
FROM monthly
FULL JOIN earlier USING (year, period, account_code)
