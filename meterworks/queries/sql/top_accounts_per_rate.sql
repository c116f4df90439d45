WITH paid AS (
    SELECT year, period, rate_code, account_code, sum(money_value)::DECIMAL(28, 4) AS money
    FROM summaries WHERE account_code IS NOT NULL AND rate_code IS NOT NULL AND money_value IS NOT NULL GROUP BY ALL
)
SELECT year, period, rate_code, (row_number() OVER (rate ORDER BY money DESC, account_code))::INT AS place,
       account_code, money, money::DOUBLE / nullif(sum(money) OVER rate, 0)::DOUBLE AS share
FROM paid
WINDOW rate AS (PARTITION BY year, period, rate_code)
QUALIFY place <= 10
