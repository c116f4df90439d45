SELECT *, CASE WHEN file_date > DATE '2024-02-27' THEN 2 ELSE 1 END AS first_run FROM hourly_usage_audit
