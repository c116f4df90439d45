WITH counted AS (
    SELECT process, feed, file_date, file_status, count(DISTINCT hour_start)::INT AS covered_hours,
           count(problem) AS bad_lines,
           bool_or('upload/consolidation_' || file IN (SELECT path FROM file_listing WHERE NOT is_dir)) AS delivered
    FROM feed_days
    LEFT JOIN parsed_lines USING (process, feed, file_date)
    WHERE file_date < DATE '2024-03-01'
    GROUP BY ALL
)
SELECT *, file_status = 'present' AND delivered AND covered_hours = 24 AND bad_lines = 0 AS ready FROM counted
