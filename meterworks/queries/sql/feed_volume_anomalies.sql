WITH volumes AS (
    SELECT process, feed, hour_start, count(*) AS record_count
    FROM parsed_lines WHERE hour_start IS NOT NULL GROUP BY ALL
), usual AS (
    SELECT process, feed, median(record_count::DOUBLE) AS baseline, mad(record_count::DOUBLE) AS deviation
    FROM volumes WHERE hour_start < TIMESTAMP '2024-03-01' GROUP BY ALL HAVING count(*) >= 24
)
SELECT process, feed, hour_start, record_count, baseline,
       (record_count - baseline) / greatest(1.4826 * deviation, 1) AS score
FROM volumes
JOIN usual USING (process, feed)
WHERE hour_start >= TIMESTAMP '2024-03-01' AND abs(score) > 3.5
