SELECT CASE WHEN grouping(year) = 1 THEN 'total' WHEN grouping(rate_table) = 1 THEN 'period'
            WHEN grouping(rate_code) = 1 THEN 'rate_table' ELSE 'rate_code' END AS level,
       year, period, rate_table, rate_code, count(*) AS row_count, sum(money_value)::DECIMAL(28, 4) AS money,
       count(DISTINCT account_code) AS account_count
FROM summaries
GROUP BY ROLLUP ((year, period), rate_table, rate_code)
HAVING count(*) > 0
