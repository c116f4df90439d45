WITH distinct_rows AS (
    SELECT DISTINCT *, regexp_split_to_array(content, '\r?\n') AS pieces FROM upload_files
)
SELECT process, feed, file_name, delivered_at,
       CASE WHEN regexp_full_match(file_name, '[0-9]{8}\.txt') AND file_name NOT LIKE '0000%'
            THEN try_strptime(file_name, '%Y%m%d.txt')::DATE END AS file_date,
       process IN ('consolidation_backups', 'consolidation_cinder_volume', 'consolidation_nova_compute') AS owed,
       CASE WHEN pieces[-1] = '' THEN pieces[:-2] ELSE pieces END AS lines,
       delivered_at = max(delivered_at) OVER (PARTITION BY process, feed, file_name) AS is_latest
FROM distinct_rows
