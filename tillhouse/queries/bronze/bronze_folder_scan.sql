SELECT feed, filial, batch_date, payload IS NOT NULL AS found, octet_length(payload) AS size_bytes,
       sha256(payload) AS sha256
FROM requests
LEFT JOIN (
    FROM bronze_objects
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY modified_at DESC, object_id DESC) = 1
) ON object_key = prefix || stem || batch_date || extension AND octet_length(payload) > 0
