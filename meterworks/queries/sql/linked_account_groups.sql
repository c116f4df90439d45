WITH RECURSIVE uses AS (
    SELECT DISTINCT account_code, server FROM server_charges WHERE account_code IS NOT NULL
), reach AS (
    SELECT account_code, account_code AS reached FROM details WHERE account_code IS NOT NULL
    UNION
    SELECT reach.account_code, other.account_code
    FROM reach
    JOIN uses AS own ON own.account_code = reach.reached
    JOIN uses AS other ON other.server = own.server
)
SELECT account_code, min(reached) AS group_code, count(DISTINCT reached) AS group_size
FROM reach
GROUP BY ALL
