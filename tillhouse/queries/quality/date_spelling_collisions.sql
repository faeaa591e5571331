SELECT filial, sale_date, count(DISTINCT spelling) AS n_formats, count(*) AS n_rows,
       count(DISTINCT n_venda) FILTER (is_shared) AS n_shared_sales,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM (
    SELECT *, count(DISTINCT spelling) OVER (PARTITION BY filial, sale_date, n_venda) > 1 AS is_shared
    FROM (SELECT *, [data[5] = '-', length(data) > 10] AS spelling FROM detail_history)
    WHERE sale_date IS NOT NULL
)
GROUP BY filial, sale_date
HAVING n_formats > 1
