WITH classified AS (
    SELECT process, feed, file_date, count(region) AS names, count(*) FILTER (go_live <= DATE '2024-02-29') AS live,
           CASE WHEN names = 0 THEN 'no_region' WHEN live > 0 AND names > live THEN 'mixed'
                WHEN live > 1 THEN 'several_prod' END AS reason
    FROM line_regions GROUP BY process, feed, file_date, line_no
)
SELECT process, feed, reason, count(*) AS line_count, min(file_date) AS first_date, max(file_date) AS last_date
FROM classified
WHERE reason IS NOT NULL
GROUP BY ALL
