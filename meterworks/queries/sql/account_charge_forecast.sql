WITH daily AS (
    SELECT account_code, usage_start_date::DATE - DATE '2023-12-01' AS day, sum(money_value) AS money
    FROM summaries WHERE account_code IS NOT NULL AND money_value IS NOT NULL AND day BETWEEN 0 AND 90 GROUP BY ALL
), series AS (
    SELECT account_code, unnest(range(91)) AS day FROM (SELECT DISTINCT account_code FROM daily)
)
SELECT account_code, count(money) AS active_days,
       regr_slope(coalesce(money, 0), day) AS slope, regr_intercept(coalesce(money, 0), day) AS intercept,
       greatest(31 * intercept + slope * list_sum(range(91, 122)), 0) AS forecast
FROM series
LEFT JOIN daily USING (account_code, day)
GROUP BY account_code
