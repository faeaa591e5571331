SELECT DISTINCT *, coalesce(prefix(hex(payload), '25504446'), false) AS is_real,
       payload IS NOT NULL AND (is_real OR coalesce(content_type ILIKE '%application/pdf%', false)) AS is_pdf
FROM captured_responses
