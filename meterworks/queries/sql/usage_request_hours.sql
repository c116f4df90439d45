WITH resolved AS (
    SELECT *, try_cast(printf('%04d-%s-%d', coalesce(year_arg, year(requested_at)),
                              coalesce(month_arg, strftime(requested_at, '%m')), coalesce(day_arg, day(requested_at)))
                       AS DATE) AS named_day,
           CASE WHEN NOT regexp_full_match(month_arg, '0[1-9]|1[0-2]') OR hours_arg NOT IN ('all_day', 'up_to_now')
                THEN 'invalid_argument'
                WHEN named_day IS NULL OR year(named_day) NOT BETWEEN 1 AND 9999 THEN 'invalid_date' END AS error
    FROM run_requests WHERE tool = 'usage_audit'
)
SELECT request_id,
       printf('%02d:00:00', unnest(CASE WHEN error IS NOT NULL THEN [NULL] WHEN hours_arg = 'all_day' THEN range(24)
                                        WHEN hours_arg = 'up_to_now' THEN range(hour(requested_at) + 1)
                                        ELSE [hour(requested_at)] END)) AS start_time,
       CASE WHEN error IS NULL THEN named_day END AS audit_date, error
FROM resolved
