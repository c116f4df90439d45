WITH asked AS (
    SELECT request_id, feed, date_trunc('hour', instant) AS hour_start
    FROM hourly_spine JOIN run_requests USING (request_id) WHERE error IS NULL AND feed IS NOT NULL
), seen AS (
    SELECT DISTINCT feed, hour_start, true AS covered FROM parsed_lines
)
SELECT request_id, feed, count(*) AS hour_count, count(covered) AS covered_hours,
       min(hour_start) FILTER (covered IS NULL) AS first_missing
FROM asked
LEFT JOIN seen USING (feed, hour_start)
GROUP BY ALL
