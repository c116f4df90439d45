WITH counted AS (
    SELECT process, feed, file_date, list(line_no) AS line_numbers, fields,
           try_cast(regexp_extract(fields[6], '^[0-9]{1,4}$') AS INT) AS n,
           try_cast(regexp_extract(fields[7 + 2 * n], '^[0-9]{1,4}$') AS INT) AS m
    FROM parsed_lines GROUP BY process, feed, file_date, line, fields
), paired AS (
    SELECT *, list_transform(range(n), lambda i: fields[7 + 2 * i]) AS names,
           list_transform(range(m), lambda i: fields[8 + 2 * n + 2 * i]) AS codes,
           list_transform(range(m), lambda i: fields[9 + 2 * n + 2 * i]) AS amounts
    FROM counted WHERE len(fields) = 7 + 2 * n + 2 * m
)
SELECT process, feed, file_date, line_numbers, fields[6 + 2 * list_position(names, 'ACCOUNT_CODE')] AS account_code,
       unnest(codes) AS rate_code, try_cast(unnest(amounts) AS DECIMAL(18, 5)) AS amount
FROM paired
WHERE len(list_filter(amounts, lambda text: regexp_full_match(text, '-?[0-9]{1,12}(\.[0-9]{1,5})?'))) = m
