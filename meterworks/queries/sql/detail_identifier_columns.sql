SELECT load_tracking_uid, detail_uid, detail_line,
       min(nullif(ident_value, '')) FILTER (ident_name = 'ACCOUNT_CODE') AS account_code,
       min(nullif(ident_value, '')) FILTER (ident_name = 'SERVER') AS server,
       min(nullif(ident_value, '')) FILTER (ident_name = 'NetworkZone') AS network_zone,
       min(nullif(ident_value, '')) FILTER (ident_name = 'TemplateName') AS template_name,
       min(nullif(ident_value, '')) FILTER (ident_name = 'COST_CENTER') AS cost_center,
       count(*)
           - count(*) FILTER (ident_name IN ('ACCOUNT_CODE', 'SERVER', 'NetworkZone', 'TemplateName', 'COST_CENTER'))
           AS other_count
FROM tags
GROUP BY ALL
