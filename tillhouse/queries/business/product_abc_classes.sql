SELECT filial, c_digo, quantity, revenue, product_rank, cumulative / whole AS cumulative_share,
       CASE WHEN cumulative - revenue < 0.80 * whole THEN 'A' WHEN cumulative - revenue < 0.95 * whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranked AS product_rank, sum(revenue) OVER ranked AS cumulative,
           sum(revenue) OVER (PARTITION BY filial) AS whole
    FROM (
        SELECT filial, c_digo, coalesce(sum(qtd), 0)::BIGINT AS quantity, sum(amount)::DECIMAL(28, 2) AS revenue
        FROM detail_history WHERE c_digo IS NOT NULL GROUP BY ALL
    )
    WHERE revenue > 0
    WINDOW ranked AS (PARTITION BY filial ORDER BY revenue DESC, c_digo)
)
