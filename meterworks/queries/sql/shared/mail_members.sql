WITH listed AS (
    SELECT unnest(json_extract(body, '$.groups[*]')) AS entry,
           generate_subscripts(json_extract(body, '$.groups[*]'), 1) AS place
    FROM config_docs WHERE doc_name = 'mail_groups'
), last_groups AS (
    SELECT entry ->> 'name' AS mail_group, arg_max(entry, place) AS last_entry FROM listed GROUP BY ALL
)
SELECT DISTINCT mail_group, unnest(json_extract_string(last_entry, '$.members[*]')) AS recipient FROM last_groups
