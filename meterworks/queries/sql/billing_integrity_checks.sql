SELECT load_tracking_uid, detail_uid, detail_line, 'no_identifiers' AS problem
FROM details ANTI JOIN tags USING (load_tracking_uid, detail_uid, detail_line)
UNION
SELECT load_tracking_uid, detail_uid, detail_line, 'no_detail'
FROM tags ANTI JOIN details USING (load_tracking_uid, detail_uid, detail_line)
UNION
SELECT load_tracking_uid, detail_uid, detail_line, 'unknown_identifier' FROM tags WHERE ident_name IS NULL
UNION
SELECT load_tracking_uid, detail_uid, detail_line, 'repeated_identifier'
FROM tags GROUP BY load_tracking_uid, detail_uid, detail_line, ident_number HAVING count(*) > 1
UNION
SELECT load_tracking_uid, detail_uid, detail_line, 'reused_line'
FROM tags QUALIFY count(DISTINCT load_tracking_uid) OVER (PARTITION BY detail_uid, detail_line) > 1
