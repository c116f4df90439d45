WITH metered AS (
    SELECT file_date AS usage_date, account_code, rate_code, units FROM daily_metered_usage
), billed AS (
    SELECT usage_start_date::DATE AS usage_date, account_code, rate_code, coalesce(sum(resource_units), 0) AS units
    FROM summaries GROUP BY ALL
)
SELECT usage_date, account_code, rate_code,
       coalesce(metered.units, 0)::DECIMAL(28, 5) AS metered_units,
       coalesce(billed.units, 0)::DECIMAL(28, 5) AS billed_units,
       (billed_units - metered_units)::DECIMAL(29, 5) AS difference,
       CASE WHEN billed.units IS NULL THEN 'not_billed' WHEN metered.units IS NULL THEN 'not_metered'
            ELSE 'differs' END AS status
FROM metered
FULL JOIN billed USING (usage_date, account_code, rate_code)
WHERE usage_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
  AND account_code IS NOT NULL AND rate_code IS NOT NULL AND difference <> 0
