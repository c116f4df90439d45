WITH copied AS (
    SELECT 'bill_summary' AS table_name, load_tracking_uid, money_value,
           account_code LIKE '% ' OR rate_code LIKE '% ' OR rate_table LIKE '% ' AS padded
    FROM bill_summary
    UNION ALL
    SELECT 'bill_detail', load_tracking_uid, money_value, account_code LIKE '% ' OR rate_code LIKE '% ' FROM bill_detail
    UNION ALL
    SELECT 'detail_idents', load_tracking_uid, NULL, ident_value LIKE '% ' FROM detail_idents
    UNION ALL
    SELECT 'ident_names', NULL, NULL, ident_name LIKE '% ' FROM ident_names
)
SELECT table_name, load_tracking_uid, count(*) AS row_count, count(*) FILTER (padded) AS trimmed_rows,
       sum(money_value)::DECIMAL(28, 4) AS money
FROM copied
GROUP BY ALL
