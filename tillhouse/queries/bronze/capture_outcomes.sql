SELECT extraction_id, count(*) AS n_responses, count(*) FILTER (seen.is_pdf) AS n_pdfs, pick.response_id,
       CASE WHEN pick.response_id IS NULL THEN 'no_pdf' WHEN pick.is_real THEN 'ok'
            WHEN bool_or(seen.is_real) THEN 'wrong_pick' ELSE 'not_a_pdf' END AS outcome
FROM responses AS seen LEFT JOIN picked_responses AS pick USING (extraction_id)
GROUP BY extraction_id, pick.response_id, pick.is_real
