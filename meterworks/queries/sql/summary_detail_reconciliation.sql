WITH s AS (
    SELECT account_code, rate_code, start_date AS accounting_start, end_date AS accounting_end,
           usage_start_date::DATE AS usage_start, usage_end_date::DATE AS usage_end,
           count(*) AS n, sum(resource_units) AS units, sum(money_value) AS money
    FROM summaries GROUP BY ALL
), d AS (
    SELECT account_code, rate_code, accounting_start_date AS accounting_start, accounting_end_date AS accounting_end,
           start_date::DATE AS usage_start, end_date::DATE AS usage_end,
           count(*) AS n, sum(resource_units) AS units, sum(money_value) AS money
    FROM details GROUP BY ALL
)
SELECT account_code, rate_code, accounting_start, accounting_end, usage_start, usage_end,
       CASE WHEN d.n IS NULL THEN 'summary_only' WHEN s.n IS NULL THEN 'detail_only'
            ELSE 'amounts_differ' END AS status,
       coalesce(s.n, 0) AS summary_rows, coalesce(d.n, 0) AS detail_rows,
       coalesce(s.units, 0)::DECIMAL(28, 5) AS summary_units, coalesce(d.units, 0)::DECIMAL(28, 5) AS detail_units,
       coalesce(s.money, 0)::DECIMAL(28, 4) AS summary_money, coalesce(d.money, 0)::DECIMAL(28, 4) AS detail_money
FROM s
FULL JOIN d USING (account_code, rate_code, accounting_start, accounting_end, usage_start, usage_end)
WHERE account_code || rate_code || accounting_start || accounting_end || usage_start || usage_end IS NOT NULL
  AND (s.n IS NULL OR d.n IS NULL OR summary_units <> detail_units OR summary_money <> detail_money)
