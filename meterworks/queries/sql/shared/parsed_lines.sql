WITH cut AS (
    SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1) AS raw,
           regexp_full_match(',' || line, '(?:,(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?)*') AS closed
    FROM usage_lines
), unquoted AS (
    SELECT * EXCLUDE (raw, closed),
           CASE WHEN NOT closed THEN 'unclosed_quote' WHEN len(raw) < 4 THEN 'too_few_fields' END AS parse_error,
           CASE WHEN parse_error IS NULL THEN list_transform(raw, lambda field:
               replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
               || regexp_replace(field, '^"(?:[^"]|"")*"', '')) END AS fields
    FROM cut
)
SELECT *, fields[4] AS start_time,
       CASE WHEN regexp_full_match(start_time, '([01][0-9]|2[0-3]):00:00')
            THEN file_date + try_cast(start_time AS TIME) END AS hour_start,
       fields[list_position(fields, 'SERVER') + 1] AS server,
       CASE WHEN fields IS NULL THEN 'malformed_input'
            WHEN NOT list_has_all(fields, ['ActionInProgress', 'NetworkZone', 'TemplateName'])
            THEN 'missing_metadata' END AS problem
FROM unquoted
