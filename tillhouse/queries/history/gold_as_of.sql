SELECT filial, data_venda, count(*) AS n_sales, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue, extracted_at
FROM seller_rows WHERE extracted_at IS NULL OR extracted_at <= TIMESTAMP '2024-03-06 15:00:00'
GROUP BY filial, data_venda, extracted_at
QUALIFY row_number() OVER (PARTITION BY filial, data_venda ORDER BY extracted_at DESC NULLS LAST) = 1
