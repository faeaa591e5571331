SELECT filial, vendedor, grupo, count(*) AS n_lines, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(desconto_r::VARCHAR::DECIMAL(28, 2)), 0)::DECIMAL(28, 2) AS discount
FROM detail_history
LEFT JOIN (
    SELECT filial, sale_date, try_cast(numero_venda AS BIGINT) AS n_venda, min(vendedor) AS vendedor
    FROM seller_history GROUP BY ALL
) USING (filial, sale_date, n_venda)
WHERE n_venda IS NOT NULL
GROUP BY ALL
