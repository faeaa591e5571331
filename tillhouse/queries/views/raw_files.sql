SELECT *, octet_length(payload) AS size_bytes,
       CASE WHEN octet_length(payload) = 0 THEN 'empty'
            WHEN prefix(hex(payload), '25504446') THEN 'pdf'
            WHEN prefix(hex(payload), '504B0304') THEN 'ooxml'
            WHEN prefix(hex(payload), 'D0CF11E0A1B11AE1') THEN 'biff'
            ELSE 'other' END AS file_format
FROM bronze_objects LEFT JOIN dated_keys USING (object_key)
