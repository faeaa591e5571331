SELECT object_key, modified_at, page_no, line_no, line, outcome, vendedor,
       CASE WHEN is_sale THEN 'filtered' WHEN regexp_matches(line, 'R\$[\s\pZ\v\x85]*-') THEN 'negative_amount'
            ELSE 'malformed' END AS reason
FROM classified_lines
WHERE outcome != 'sale' AND contains(line, 'R$') AND regexp_matches(line, '\p{Nd}{2}/\p{Nd}{2}/\p{Nd}{4}')
