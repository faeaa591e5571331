SELECT *, rank() OVER (PARTITION BY filial, sale_month ORDER BY revenue DESC) AS seller_rank,
       revenue / nullif(sum(revenue) OVER (PARTITION BY filial, sale_month), 0) AS share
FROM (
    SELECT filial, sale_month, vendedor, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM seller_history WHERE sale_date IS NOT NULL AND vendedor != 'Desconhecido' GROUP BY ALL
)
QUALIFY seller_rank <= 3
