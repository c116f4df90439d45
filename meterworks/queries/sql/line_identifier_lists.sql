SELECT load_tracking_uid, detail_uid, detail_line, count(*) AS num_identifiers,
       string_agg(ident_name || ',"' || ident_value || '"', ',' ORDER BY ident_number, ident_value) AS identifiers
FROM tags
WHERE ident_name <> 'ACCOUNT_CODE'
GROUP BY ALL
