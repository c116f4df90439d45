WITH bounds AS (
    SELECT request_id,
           list_transform([start_text, end_text], lambda text:
               CASE WHEN regexp_full_match(text, '[0-9]{12}') AND text NOT LIKE '0000%'
                    THEN try_strptime(text, '%Y%m%d%H%M') END) AS ends,
           CASE WHEN ends[1] IS NULL THEN 'invalid_start' WHEN ends[2] IS NULL THEN 'invalid_end'
                WHEN ends[2] <= ends[1] THEN 'end_not_after_start' END AS error
    FROM run_requests WHERE tool = 'hour_range'
)
SELECT request_id,
       unnest(CASE WHEN error IS NULL THEN generate_series(ends[1], ends[2], INTERVAL 1 HOUR) ELSE [NULL] END)
           AS instant,
       error
FROM bounds
