SELECT filial, sale_number, count(*) AS n_rows, count(DISTINCT data_venda) AS n_dates,
       count(DISTINCT vendedor) AS n_sellers,
       CASE WHEN n_dates > 1 THEN 'several_dates' WHEN count(DISTINCT sale) = 1 THEN 'exact_copy'
            ELSE 'conflicting' END AS kind
FROM seller_history AS sale
GROUP BY filial, sale_number
HAVING n_rows > 1
