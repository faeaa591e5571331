SELECT object_id, feed, filial, batch_date, file_format, size_bytes, row_number() OVER versions AS version_no,
       lead(object_id) OVER versions IS NULL AS is_current
FROM raw_files
WINDOW versions AS (PARTITION BY object_key ORDER BY modified_at, object_id)
