SELECT file_date, account_code, rate_code, sum(amount)::DECIMAL(28, 5) AS units, count(*) AS measure_count
FROM metered_measures
GROUP BY ALL
