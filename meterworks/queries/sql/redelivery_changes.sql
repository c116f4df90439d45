WITH resends AS (
    SELECT *, lag(lines) OVER (PARTITION BY process, feed, file_name ORDER BY delivered_at) AS old_lines
    FROM deliveries QUALIFY old_lines IS NOT NULL
), signed AS (
    SELECT process, feed, file_name, delivered_at, unnest(lines) AS line, 1 AS sign FROM resends
    UNION ALL
    SELECT process, feed, file_name, delivered_at, unnest(old_lines), -1 FROM resends
)
SELECT process, feed, file_name, delivered_at, line, sum(sign)::BIGINT AS change
FROM signed
GROUP BY ALL
HAVING sum(sign) <> 0
