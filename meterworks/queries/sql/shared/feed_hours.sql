WITH expected AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2024-02-01', TIMESTAMP '2024-03-04 10:00:00', INTERVAL 1 HOUR))
              AS hour_start
    FROM checked_feeds
)
SELECT process, feed, hour_start, min(arrived_at) AS first_arrival, count(line) > 0 AS covered
FROM expected
LEFT JOIN parsed_lines USING (process, feed, hour_start)
GROUP BY ALL
