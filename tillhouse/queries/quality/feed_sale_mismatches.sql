WITH detail AS (
    SELECT filial, sale_date, n_venda AS number, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS detail_amount
    FROM detail_history SEMI JOIN seller_history USING (filial, sale_date) GROUP BY ALL
), seller AS (
    SELECT filial, sale_date, try_cast(numero_venda AS BIGINT) AS number,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS seller_amount
    FROM seller_history SEMI JOIN detail_history USING (filial, sale_date) GROUP BY ALL
)
SELECT filial, sale_date, number AS sale_number, detail_amount, seller_amount,
       CASE WHEN seller_amount IS NULL THEN 'detail_only' WHEN detail_amount IS NULL THEN 'seller_only'
            ELSE 'different' END AS status
FROM detail FULL JOIN seller USING (filial, sale_date, number)
WHERE number IS NOT NULL AND detail_amount IS DISTINCT FROM seller_amount
