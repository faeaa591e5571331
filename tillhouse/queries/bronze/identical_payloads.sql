SELECT object_id, first(object_id) OVER copies AS original_id,
       CASE WHEN object_key = first(object_key) OVER copies THEN 'same_key'
            WHEN filial = first(filial) OVER copies THEN 'same_branch' ELSE 'other_branch' END AS relation,
       size_bytes
FROM raw_files WHERE feed IS NOT NULL AND size_bytes > 0
WINDOW copies AS (PARTITION BY payload ORDER BY modified_at, object_id)
QUALIFY row_number() OVER copies > 1
