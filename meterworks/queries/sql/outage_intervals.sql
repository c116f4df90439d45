WITH missed AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY process, feed ORDER BY hour_start)) AS outage
    FROM feed_hours WHERE NOT covered
)
SELECT process, feed, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hour_count,
       strftime(first_hour, '%Y%m%d%H00') AS start_text, strftime(last_hour, '%Y%m%d%H59') AS end_text,
       last_hour = TIMESTAMP '2024-03-04 10:00:00' AS ongoing
FROM missed
GROUP BY process, feed, outage
