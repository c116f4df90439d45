SELECT 'collect' AS stage, 1 AS stage_no, count(*) AS row_count, 'ok' AS status FROM collect_daily_files
UNION ALL
SELECT 'delivery_audit', 2, count(*), if(count(*) > 0, 'findings', 'ok')
FROM daily_delivery_audit WHERE scope = 'PREMON'
UNION ALL
SELECT 'usage_audit', 3, count(*), if(count(*) > 0, 'findings', 'ok') FROM hourly_usage_audit
UNION ALL
SELECT 'export', 4, count(*), 'ok' FROM month_end_export
