SELECT year, period, account_code, rate_code, rate_table, count(*) AS row_count,
       sum(resource_units)::DECIMAL(28, 5) AS units, sum(money_value)::DECIMAL(28, 4) AS money,
       count(DISTINCT load_tracking_uid) AS load_count, max(load_tracking_uid) AS last_load_uid
FROM summaries
GROUP BY ALL
