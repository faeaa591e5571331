SELECT 'detail' AS feed, filial, data AS date_text, sale_date, batch_date, extracted_at FROM detail_rows
UNION ALL
SELECT 'seller', filial, data_venda,
       CASE WHEN contains(left(data_venda, 10), '0000') THEN NULL
            WHEN regexp_matches(data_venda, '^(\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d)')
            THEN try_strptime(left(data_venda, 10), ['%d/%m/%Y', '%Y-%m-%d']) END::DATE,
       batch_date, extracted_at
FROM seller_rows
