SELECT details.*, ident_value AS server
FROM details
JOIN tags USING (load_tracking_uid, detail_uid, detail_line)
WHERE ident_name = 'SERVER' AND ident_value <> ''
