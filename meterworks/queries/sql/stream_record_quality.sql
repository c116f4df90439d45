SELECT process, feed, date_trunc('hour', arrived_at) AS window_start, count(*) AS line_count,
       count(parse_error) AS malformed_count, count(*) FILTER (problem = 'missing_metadata') AS missing_metadata_count
FROM parsed_lines
GROUP BY ALL
