SELECT extraction_id, response_id, received_at, octet_length(payload) AS size_bytes, sha256(payload) AS sha256
FROM picked_responses
