WITH spans AS (
    SELECT year, period, account_code,
           min(usage_start_date)::DATE AS usage_start_date, max(usage_end_date)::DATE AS usage_end_date
    FROM summaries GROUP BY ALL
), rates AS (
    SELECT year, period, account_code, count(*) AS num_rus,
           string_agg(rate_code || ',' || units || ',' || mean_rate || ',' || trunc(money, 2)::DECIMAL(28, 2), ','
                      ORDER BY rate_code, rate_table NULLS LAST) AS rus
    FROM account_rate_totals GROUP BY ALL
)
SELECT spans.*, num_rus, rus
FROM spans
JOIN rates ON spans.year = rates.year AND spans.period = rates.period
          AND spans.account_code IS NOT DISTINCT FROM rates.account_code
