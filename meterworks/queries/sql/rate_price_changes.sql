WITH prices AS (
    SELECT rate_code, rate_table, usage_start_date::DATE AS effective_date, rate_value AS price
    FROM summaries
    WHERE rate_code IS NOT NULL AND rate_table IS NOT NULL AND rate_value IS NOT NULL AND usage_start_date IS NOT NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY rate_code, rate_table, effective_date ORDER BY count(*) DESC, price) = 1
)
SELECT *, lag(price) OVER (PARTITION BY rate_code, rate_table ORDER BY effective_date) AS previous_price
FROM prices
QUALIFY previous_price IS NULL OR previous_price <> price
