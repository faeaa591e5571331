SELECT filial, vendedor, sale_month,
       coalesce(sum(seller_share) FILTER (extracted_at IS NULL), 0)::DECIMAL(28, 2) AS old_commission,
       coalesce(sum(seller_share) FILTER (extracted_at IS NOT NULL), 0)::DECIMAL(28, 2) AS new_commission,
       (new_commission - old_commission)::DECIMAL(28, 2) AS adjustment
FROM (
    FROM seller_history SEMI JOIN seller_batches USING (filial, data_venda)
    UNION ALL
    FROM seller_latest_snapshots SEMI JOIN seller_master USING (filial, data_venda)
)
WHERE sale_month IS NOT NULL
GROUP BY filial, vendedor, sale_month
HAVING adjustment != 0
