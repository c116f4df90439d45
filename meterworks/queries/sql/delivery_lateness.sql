WITH files AS (
    SELECT process, feed, file_date, count(*) AS times,
           floor((epoch_us(min(delivered_at)) - epoch_us(file_date + INTERVAL 1 DAY)) / 1e6)::BIGINT AS delay
    FROM deliveries WHERE file_date IS NOT NULL GROUP BY process, feed, file_date
)
SELECT process, feed, date_trunc('month', file_date)::DATE AS file_month, count(*) AS file_count,
       count(*) FILTER (delay > 21600) AS late_files, count(*) FILTER (times > 1) AS resent_files,
       avg(delay) AS mean_delay_s, max(delay) AS max_delay_s
FROM files
GROUP BY ALL
