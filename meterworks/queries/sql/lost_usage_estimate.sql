WITH last_records AS (
    SELECT process, feed, file_date, line_no, server, hour_start,
           fields[list_position(fields, 'ACCOUNT_CODE') + 1] AS account_code
    FROM parsed_lines
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND server <> '' AND hour_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY server, hour_start ORDER BY process DESC, feed DESC, line_no DESC) = 1
), gaps AS (
    SELECT *, lead(hour_start) OVER (PARTITION BY server ORDER BY hour_start) AS next_seen,
           date_diff('hour', hour_start, next_seen) - 1 AS missed
    FROM last_records
    QUALIFY missed > 0
), measures AS (
    SELECT process, feed, file_date, rate_code, amount, unnest(line_numbers) AS line_no FROM metered_measures
), prices AS (
    SELECT rate_code, sum(money_value)::DOUBLE / nullif(sum(resource_units), 0)::DOUBLE AS unit_price
    FROM summaries WHERE year = 2024 AND period = 2 GROUP BY ALL
)
SELECT account_code, rate_code, sum(missed)::BIGINT AS server_hours,
       sum(amount::DECIMAL(28, 5) * missed)::DECIMAL(28, 5) AS lost_units,
       unit_price, lost_units::DOUBLE * unit_price AS lost_money
FROM gaps
LEFT JOIN measures USING (process, feed, file_date, line_no)
LEFT JOIN prices USING (rate_code)
GROUP BY account_code, rate_code, unit_price
