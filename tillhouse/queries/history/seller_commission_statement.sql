SELECT filial, vendedor, sale_month, count(*) AS n_sales, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(seller_share), 0)::DECIMAL(28, 2) AS seller_commission,
       coalesce(sum(supervisor_share), 0)::DECIMAL(28, 2) AS supervisor_commission,
       count(*) FILTER (list_count([amount, seller_share, supervisor_share]) < 3) AS n_unreadable,
       seller_commission / nullif(revenue, 0) AS commission_rate
FROM seller_gold
GROUP BY filial, vendedor, sale_month
