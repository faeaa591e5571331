SELECT 3 - grouping(sale_month) - grouping(filial) - grouping(sale_type) AS depth,
       sale_month, filial, sale_type,
       count(*) AS n_sales, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
       sum(amount)::DOUBLE / count(amount) AS average_ticket
FROM (SELECT *, upper(tipo_venda) AS sale_type FROM seller_history WHERE sale_date IS NOT NULL)
GROUP BY ROLLUP (sale_month, filial, sale_type)
HAVING n_sales > 0
