SELECT filial, data_venda, count(*) AS n_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount, extracted_at
FROM (FROM seller_rows QUALIFY rank() OVER (PARTITION BY filial, batch_date ORDER BY extracted_at DESC) = 1)
GROUP BY filial, data_venda, batch_date, extracted_at
QUALIFY row_number() OVER (PARTITION BY filial, data_venda ORDER BY batch_date DESC NULLS LAST) = 1
