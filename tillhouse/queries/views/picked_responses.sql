FROM responses WHERE is_pdf
QUALIFY row_number() OVER (PARTITION BY extraction_id ORDER BY received_at, response_id) = 1
