WITH metered AS (
    SELECT DISTINCT server, file_date AS day, true AS is_metered FROM parsed_lines WHERE server <> ''
), billed AS (
    SELECT DISTINCT server, start_date::DATE AS day, true AS is_billed FROM server_charges
)
SELECT server, count(*) FILTER (is_metered AND is_billed) AS matched_days,
       count(*) - count(is_billed) AS unbilled_days, count(*) - count(is_metered) AS unmetered_days,
       min(day) FILTER (is_metered IS NULL OR is_billed IS NULL) AS first_gap_date
FROM metered
FULL JOIN billed USING (server, day)
WHERE day BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
GROUP BY ALL
HAVING matched_days < count(*)
