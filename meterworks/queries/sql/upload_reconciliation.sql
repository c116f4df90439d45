WITH files AS (
    SELECT * FROM deliveries WHERE is_latest AND file_date IS NOT NULL AND starts_with(process, 'consolidation_')
), sent AS (
    SELECT *, count(*) AS sent FROM (SELECT process, feed, file_date, unnest(lines) AS line FROM files) GROUP BY ALL
), held AS (
    SELECT 'consolidation_' || process AS process, feed, file_date, line, count(*) AS held FROM usage_lines GROUP BY ALL
), compared AS (
    SELECT process, feed, file_date, sum(held) AS held, sum(least(held, coalesce(sent, 0))) AS paired
    FROM held LEFT JOIN sent USING (process, feed, file_date, line) GROUP BY ALL
)
SELECT process, feed, file_date, len(lines) AS delivered_lines, coalesce(held, 0)::BIGINT AS collector_lines,
       (collector_lines - coalesce(paired, 0))::BIGINT AS missing_lines,
       (delivered_lines - coalesce(paired, 0))::BIGINT AS extra_lines
FROM files
LEFT JOIN compared USING (process, feed, file_date)
