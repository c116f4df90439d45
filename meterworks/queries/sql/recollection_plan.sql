WITH wanted AS (
    SELECT feed, date_trunc('hour', instant) AS hour_start
    FROM hourly_spine JOIN run_requests USING (request_id) WHERE error IS NULL AND feed IS NOT NULL
    EXCEPT
    SELECT feed, hour_start FROM parsed_lines
), numbered AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY feed ORDER BY hour_start)) AS run FROM wanted
)
SELECT feed, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hour_count,
       strftime(first_hour, '%Y%m%d%H00') AS start_text, strftime(last_hour, '%Y%m%d%H59') AS end_text
FROM numbered
GROUP BY feed, run
