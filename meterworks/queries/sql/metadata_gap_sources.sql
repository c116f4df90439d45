WITH tested AS (
    SELECT *, unnest(['ActionInProgress', 'NetworkZone', 'TemplateName']) AS missing_name
    FROM parsed_lines WHERE fields IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN NOT list_contains(fields, missing_name) THEN file_date END AS lacking_on FROM tested
)
SELECT process, feed, server, missing_name, count(lacking_on) AS lacking_records, count(*) AS total_records,
       min(lacking_on) AS first_date, max(lacking_on) AS last_date
FROM marked
GROUP BY ALL
HAVING lacking_records > 0
