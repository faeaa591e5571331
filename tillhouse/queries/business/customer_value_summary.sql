SELECT filial, customer, count(*) AS n_sales, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
       min(sale_date) AS first_date, max(sale_date) AS last_date, max(today) - last_date AS recency_days,
       first(vendedor ORDER BY n_served DESC, vendedor) AS main_seller
FROM (
    SELECT *, max(sale_date) OVER () AS today, count(*) OVER (PARTITION BY filial, customer, vendedor) AS n_served
    FROM seller_history WHERE sale_date IS NOT NULL AND customer NOT IN ('', 'CLIENTE PADRAO')
)
GROUP BY filial, customer
