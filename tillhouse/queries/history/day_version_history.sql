SELECT filial, data_venda, row_number() OVER versions AS version_no, extracted_at AS valid_from,
       lead(extracted_at) OVER versions AS valid_to, n_sales, revenue,
       (revenue - lag(revenue) OVER versions)::DECIMAL(28, 2) AS revenue_change
FROM (
    SELECT filial, data_venda, extracted_at, count(*) AS n_sales,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM seller_rows GROUP BY ALL
)
WINDOW versions AS (PARTITION BY filial, data_venda ORDER BY extracted_at NULLS FIRST)
