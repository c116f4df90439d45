WITH owners AS (
    SELECT server, start_date::DATE AS day, account_code
    FROM server_charges
    WHERE account_code IS NOT NULL AND start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY server, day ORDER BY start_date DESC, account_code) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY server ORDER BY day)
              - row_number() OVER (PARTITION BY server, account_code ORDER BY day) AS spell
    FROM owners
)
SELECT server, min(day) AS valid_from, account_code,
       lead(min(day)) OVER (PARTITION BY server ORDER BY min(day)) AS valid_to, count(*) AS days_seen
FROM numbered
GROUP BY server, account_code, spell
