SELECT object_key, modified_at, feed, filial, batch_date, size_bytes, sha256(payload) AS sha256
FROM raw_files WHERE feed IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY object_key, modified_at ORDER BY object_id DESC) = 1
