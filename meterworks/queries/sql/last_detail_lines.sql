SELECT year, period, account_code, detail_uid, max(detail_line) AS detail_line
FROM matched_charges
WHERE detail_uid IS NOT NULL
GROUP BY ALL
