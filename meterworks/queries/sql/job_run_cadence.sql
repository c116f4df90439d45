WITH pauses AS (
    SELECT job_id, modified_at,
           epoch_us(modified_at) - lag(epoch_us(modified_at)) OVER (PARTITION BY job_id ORDER BY modified_at) AS pause,
           greatest((pause + 30000000) // 60000000, 1) AS minutes
    FROM (SELECT DISTINCT job_id, modified_at FROM job_logs WHERE modified_at <= TIMESTAMP '2024-03-04 10:40:00')
    QUALIFY pause IS NOT NULL
), usual AS (
    SELECT job_id, minutes AS usual_minutes FROM pauses GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY count(*) DESC, minutes) = 1
)
SELECT job_id, usual_minutes, count(*) + 1 AS run_count,
       sum(greatest((2 * minutes - usual_minutes) // (2 * usual_minutes), 0))::BIGINT AS skipped_runs,
       max(minutes) AS longest_pause_minutes, max(modified_at) AS last_run_at,
       floor(epoch(TIMESTAMP '2024-03-04 10:40:00' - last_run_at)) > 120 * usual_minutes AS overdue
FROM pauses
JOIN usual USING (job_id)
GROUP BY job_id, usual_minutes
