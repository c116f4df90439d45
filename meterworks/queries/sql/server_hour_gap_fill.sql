WITH seen AS (
    SELECT process, feed, server, hour_start AS last_seen,
           fields[list_position(fields, 'ACCOUNT_CODE') + 1] AS account_code
    FROM parsed_lines
    WHERE file_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29' AND server <> '' AND hour_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY process, feed, server, hour_start ORDER BY line_no DESC) = 1
), spans AS (
    SELECT *, lead(last_seen) OVER (PARTITION BY process, feed, server ORDER BY last_seen) AS next_seen FROM seen
)
SELECT process, feed, server, unnest(range(last_seen + INTERVAL 1 HOUR, next_seen, INTERVAL 1 HOUR)) AS missing_hour,
       last_seen, next_seen, account_code
FROM spans
