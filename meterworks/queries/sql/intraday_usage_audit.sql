WITH today AS (SELECT * FROM usage_findings WHERE file_date IS NULL OR file_date = DATE '2024-03-04')
SELECT 'up_to_now' AS mode, * FROM today
UNION ALL
SELECT 'current_hour', * FROM today WHERE start_time IS NULL OR start_time = '10:00:00'
