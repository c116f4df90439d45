-- Every summary row of one billing period, without the padding of its codes. Parameters: year, period.
SELECT
    load_tracking_uid,
    year,
    period,
    rtrim(account_code) AS account_code,
    usage_start_date,
    usage_end_date,
    rtrim(rate_code) AS rate_code,
    resource_units,
    rate_value,
    money_value,
    start_date,
    end_date,
    rtrim(rate_table) AS rate_table
FROM bill_summary
WHERE year = :year AND period = :period
