WITH cut AS (
    SELECT line, count(*) AS copies, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1) AS fields,
           CASE WHEN regexp_matches(line, '[\r\n]') THEN 'line_break'
                WHEN NOT regexp_full_match(',' || line, '(?:,(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?)*')
                THEN 'unclosed_quote' END AS fault
    FROM month_end_export GROUP BY line
), counted AS (
    SELECT *, list_transform(fields, lambda field: try_cast(
               regexp_extract(regexp_replace(field, '^"([0-9]*)"', '\1'), '^[0-9]{1,9}$') AS BIGINT)) AS counts
    FROM cut
)
SELECT line, copies, CASE WHEN fault IS NULL THEN len(fields)::INT END AS field_count,
       coalesce(fault, CASE WHEN len(fields) = 8 + 4 * counts[7] + 2 * counts[8 + 4 * counts[7]] THEN 'ok' END,
                'count_mismatch') AS status
FROM counted
