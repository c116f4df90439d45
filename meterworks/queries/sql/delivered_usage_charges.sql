WITH routed AS (
    SELECT process, feed, file_date, line, if(min(go_live) <= file_date, 'prod', 'non_prod') AS route
    FROM collect_daily_files
    LEFT JOIN region_names ON contains(line, region)
    WHERE regexp_full_match(',' || line, '(?:,(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?)*')
    GROUP BY process, feed, file_date, line
), cut AS (
    SELECT route, file_date,
           list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1), lambda field:
               replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
               || regexp_replace(field, '^"(?:[^"]|"")*"', '')) AS fields
    FROM routed
), counted AS (
    SELECT *, try_cast(regexp_extract(fields[6], '^[0-9]{1,4}$') AS INT) AS n,
           try_cast(regexp_extract(fields[7 + 2 * n], '^[0-9]{1,4}$') AS INT) AS m
    FROM cut
), paired AS (
    SELECT *, list_transform(range(n), lambda i: fields[7 + 2 * i]) AS names,
           list_transform(range(m), lambda i: fields[8 + 2 * n + 2 * i]) AS codes,
           list_transform(range(m), lambda i: fields[9 + 2 * n + 2 * i]) AS amounts
    FROM counted WHERE len(fields) = 7 + 2 * n + 2 * m
), measures AS (
    SELECT route, file_date, fields[6 + 2 * list_position(names, 'ACCOUNT_CODE')] AS account_code,
           unnest(codes) AS rate_code, try_cast(unnest(amounts) AS DECIMAL(18, 5)) AS amount
    FROM paired
    WHERE len(list_filter(amounts, lambda text: regexp_full_match(text, '-?[0-9]{1,12}(\.[0-9]{1,5})?'))) = m
), totals AS (
    SELECT route, file_date, account_code, rate_code, sum(amount)::DECIMAL(28, 5) AS units FROM measures GROUP BY ALL
), prices AS (
    SELECT * FROM rate_price_changes WHERE rate_table = 'STANDARD'
)
SELECT totals.*, price, round(units * price, 4)::DECIMAL(38, 4) AS money
FROM totals
ASOF LEFT JOIN prices ON totals.rate_code = prices.rate_code AND file_date >= effective_date
