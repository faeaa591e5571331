SELECT filial, sale_date, count(*) AS n_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount, extracted_at
FROM detail_rows
GROUP BY filial, sale_date, extracted_at
QUALIFY row_number() OVER (PARTITION BY filial, sale_date ORDER BY extracted_at DESC NULLS LAST) = 1
