SELECT filial, sale_date, coalesce(detail.n, 0) AS detail_rows, coalesce(seller.n, 0) AS seller_rows,
       coalesce(detail.amount, 0)::DECIMAL(28, 2) AS detail_amount,
       coalesce(seller.amount, 0)::DECIMAL(28, 2) AS seller_amount,
       (detail_amount - seller_amount)::DECIMAL(28, 2) AS difference,
       CASE WHEN seller.n IS NULL THEN 'detail_only' WHEN detail.n IS NULL THEN 'seller_only'
            WHEN difference = 0 THEN 'equal' ELSE 'different' END AS status
FROM (SELECT filial, sale_date, count(*) AS n, sum(amount) AS amount FROM detail_history GROUP BY ALL) AS detail
FULL JOIN (SELECT filial, sale_date, count(*) AS n, sum(amount) AS amount FROM seller_history GROUP BY ALL)
    AS seller USING (filial, sale_date)
WHERE sale_date IS NOT NULL
