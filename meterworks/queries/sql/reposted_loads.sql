WITH marked AS (
    SELECT *, min(load_tracking_uid) OVER (PARTITION BY detail_uid, detail_line, rate_code) AS first_load,
           load_tracking_uid <> first_load AS repost
    FROM details
)
SELECT load_tracking_uid, count(*) AS row_count, count(*) FILTER (repost) AS reposted_rows,
       coalesce(sum(money_value) FILTER (repost), 0)::DECIMAL(28, 4) AS reposted_money,
       min(first_load) FILTER (repost) AS original_load_uid
FROM marked
GROUP BY ALL
HAVING bool_or(repost)
