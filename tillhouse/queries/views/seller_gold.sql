FROM seller_rows
QUALIFY rank() OVER (PARTITION BY filial, data_venda ORDER BY extracted_at DESC NULLS LAST) = 1
