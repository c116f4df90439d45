SELECT load_tracking_uid, detail_uid, detail_line, ident_number,
       rtrim(ident_name, ' ') AS ident_name, rtrim(ident_value, ' ') AS ident_value
FROM detail_idents
LEFT JOIN ident_names USING (ident_number)
