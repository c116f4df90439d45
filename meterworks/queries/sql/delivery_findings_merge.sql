WITH runs AS (
    SELECT DISTINCT process, feed,
           unnest([TIMESTAMP '2024-02-29 02:00:00', TIMESTAMP '2024-03-01 02:00:00', TIMESTAMP '2024-03-04 02:00:00'])
               AS run_at
    FROM deliveries WHERE owed
), checks AS (
    SELECT *, unnest(range(DATE '2024-02-01', run_at::DATE, INTERVAL 1 DAY))::DATE AS file_date FROM runs
), results AS (
    SELECT process, feed, file_date, run_at, count(*) FILTER (delivered_at <= run_at) = 0 AS missing
    FROM checks LEFT JOIN deliveries USING (process, feed, file_date) GROUP BY process, feed, file_date, run_at
)
SELECT process, feed, file_date, min(run_at) FILTER (missing) AS first_seen, max(run_at) FILTER (missing) AS last_seen,
       (count(*) FILTER (missing))::INT AS runs_missing, min(run_at) FILTER (NOT missing) AS resolved_at
FROM results
GROUP BY ALL
HAVING bool_or(missing)
