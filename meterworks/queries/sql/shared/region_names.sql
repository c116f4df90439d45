WITH blocks AS (
    SELECT unnest(json_extract(body, '$.regions[*]')) AS block FROM config_docs WHERE doc_name = 'region_rules'
), entries AS (
    SELECT block ->> 'type' AS type, unnest(json_extract(block, '$.regions[*]')) AS entry FROM blocks
)
SELECT entry ->> 'name' AS region, min(CASE WHEN type = 'prod' THEN (entry ->> 'date')::DATE END) AS go_live
FROM entries
GROUP BY ALL
