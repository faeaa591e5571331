SELECT *, contains(upper(line), 'TOTAL VENDA:') AS is_terminator, fields.numero_venda != '' AS is_sale,
       regexp_matches(compact, 'LOJA EXEMPLO|CENTRO|CNPJ|PERÍODO:|RELATÓRIO|TOTAL|CLIENTE|TIPO DATA')
       OR regexp_matches(compact, 'VALOR COMISSÃO|\(88\)|@')
       OR regexp_full_match(compact, '\p{Nd}{2}/\p{Nd}{2}/\p{Nd}{4}')
       OR compact IN ('VENDEDOR SUPERVISOR', 'VENDEDOR', 'SUPERVISOR') AS is_noise
FROM (
    SELECT object_key, modified_at, page_no, line_no,
           regexp_replace(piece, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS line,
           upper(regexp_replace(line, '[\s\pZ\v\x85]+', ' ', 'g')) AS compact,
           regexp_extract(
               line,
               '^(.*?)[\s\pZ\v\x85]+([A-Za-z-]+)[\s\pZ\v\x85]+(\p{Nd}{2}/\p{Nd}{2}/\p{Nd}{4})'
               || '[\s\pZ\v\x85]+(\p{Nd}+)' || repeat('[\s\pZ\v\x85]+(R\$[\s\pZ\v\x85]*[\p{Nd}.,]+)', 3) || '$',
               ['cliente', 'tipo_venda', 'data_venda', 'numero_venda', 'valor_total', 'comissao_vendedor',
                'comissao_supervisor']
           ) AS fields
    FROM (
        SELECT *, unnest(string_split(page_text, chr(10))) AS piece,
               generate_subscripts(string_split(page_text, chr(10)), 1) - 1 AS line_no
        FROM report_pages
    )
)
WHERE line != ''
