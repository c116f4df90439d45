WITH lagged AS (
    SELECT *, date_trunc('month', usage_start_date)::DATE AS usage_month,
           year::BIGINT * 12 + period - year(usage_month) * 12 - month(usage_month) AS months
    FROM summaries
)
SELECT account_code, usage_month, count(*) FILTER (months > 0) AS late_rows, max(months) AS max_lag,
       coalesce(sum(money_value) FILTER (months > 0), 0)::DECIMAL(28, 4) AS late_money,
       coalesce(sum(money_value), 0)::DECIMAL(28, 4) AS restated_money
FROM lagged
GROUP BY ALL
HAVING max(months) > 0
