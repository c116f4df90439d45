SELECT year, period, account_code, rate_code, rate_table, count(*) AS row_count,
       sum(resource_units)::DECIMAL(28, 5) AS units, sum(money_value)::DECIMAL(28, 4) AS money,
       (((sum(rate_value) * 100000000)::HUGEINT // nullif(count(rate_value), 0))::DECIMAL(28, 0) * 0.00000001)
           ::DECIMAL(18, 8) AS mean_rate,
       money::DOUBLE / nullif(units, 0)::DOUBLE AS effective_rate
FROM summaries
GROUP BY year, period, account_code, rate_code, rate_table
