SELECT process, feed, hour_start
FROM feed_hours
WHERE hour_start + INTERVAL 2 HOUR <= TIMESTAMP '2024-03-04 10:40:00'
  AND (NOT covered OR first_arrival >= hour_start + INTERVAL 2 HOUR)
