SELECT filial, data_venda, vendedor, count(*) AS n_sales, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(seller_share), 0)::DECIMAL(28, 2) AS seller_commission, extracted_at
FROM seller_latest_snapshots
GROUP BY ALL
