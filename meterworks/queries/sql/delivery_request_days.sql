WITH resolved AS (
    SELECT *, requested_at::DATE - 1 AS yesterday,
           CASE month_arg WHEN 'PREMON' THEN strftime(requested_at - INTERVAL 1 MONTH, '%Y-%m')
                          WHEN 'CURMON' THEN strftime(requested_at, '%Y-%m')
                          ELSE printf('%04d-%s', year_arg, month_arg) END AS month_text,
           try_cast(month_text || '-' || coalesce(day_arg, 1) AS DATE) AS named_day,
           CASE WHEN NOT regexp_full_match(coalesce(month_arg, ''), '0[1-9]|1[0-2]|PREMON|CURMON') THEN 'invalid_month'
                WHEN month_text IS NULL THEN 'no_year'
                WHEN named_day IS NULL OR year(named_day) NOT BETWEEN 1 AND 9999 THEN 'invalid_date' END AS error
    FROM run_requests WHERE tool = 'delivery_audit'
)
SELECT request_id,
       unnest(CASE WHEN error IS NOT NULL THEN [NULL]
                   WHEN day_arg IS NOT NULL THEN [named_day::TIMESTAMP]
                   WHEN month_arg = 'CURMON'
                   THEN generate_series(date_trunc('month', yesterday), yesterday, INTERVAL 1 DAY)
                   ELSE generate_series(named_day, last_day(named_day), INTERVAL 1 DAY) END)::DATE AS audit_date,
       error
FROM resolved
