SELECT regexp_replace(feed, '^[^_]*_', '') AS region, hour_start, count(*) AS feed_count,
       count(*) FILTER (NOT covered) AS silent_feeds
FROM feed_hours
GROUP BY ALL
HAVING silent_feeds > feed_count / 2
