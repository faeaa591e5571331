WITH sales AS (
    SELECT filial, data_venda, extracted_at, sale_number, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
           min(vendedor) AS seller,
           dense_rank() OVER (PARTITION BY filial, data_venda ORDER BY extracted_at NULLS FIRST) AS version_no
    FROM seller_rows GROUP BY filial, data_venda, extracted_at, sale_number
)
SELECT filial, data_venda, versions.extracted_at, sale_number,
       CASE WHEN earlier.seller IS NULL THEN 'added' WHEN later.seller IS NULL THEN 'cancelled'
            ELSE 'amended' END AS change,
       earlier.amount AS old_amount, later.amount AS new_amount,
       earlier.seller AS old_seller, later.seller AS new_seller
FROM sales AS later
FULL JOIN (SELECT * REPLACE (version_no + 1 AS version_no) FROM sales) AS earlier
    USING (filial, data_venda, version_no, sale_number)
JOIN (SELECT DISTINCT filial, data_venda, version_no, extracted_at FROM sales WHERE version_no > 1) AS versions
    USING (filial, data_venda, version_no)
WHERE earlier.amount IS DISTINCT FROM later.amount OR earlier.seller IS DISTINCT FROM later.seller
