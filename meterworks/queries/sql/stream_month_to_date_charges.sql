SELECT year, period, account_code, usage_start_date::DATE AS usage_date,
       coalesce(sum(money_value), 0)::DECIMAL(28, 4) AS money,
       sum(money) OVER (PARTITION BY year, period, account_code ORDER BY usage_date) AS money_to_date
FROM summaries
WHERE usage_start_date IS NOT NULL
GROUP BY 1, 2, 3, 4
