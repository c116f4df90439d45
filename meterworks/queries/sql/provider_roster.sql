WITH names AS (
    SELECT line_no,
           (SELECT arg_max_null(CASE WHEN type = 'VARCHAR' THEN value ->> '$' END, id)
            FROM json_each(CASE WHEN json_valid(line) THEN line ELSE '{}' END) WHERE key = 'provider_name')
               AS provider_name
    FROM provider_lines
)
SELECT line_no, provider_name,
       CASE WHEN provider_name IS NULL THEN 'malformed'
            WHEN ends_with(provider_name, '_nova') THEN 'checked'
            WHEN NOT ends_with(provider_name, '_cinder') THEN 'invalid'
            WHEN contains(provider_name, 'VMWARE') THEN 'ignored' ELSE 'checked' END AS status,
       CASE WHEN status = 'checked' THEN if(ends_with(provider_name, '_nova'), 'nova_compute', 'cinder_volume') END
           AS process,
       provider_name IS NOT NULL AND row_number() OVER (PARTITION BY provider_name ORDER BY line_no) > 1 AS is_repeat
FROM names
