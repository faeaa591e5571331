FROM seller_snapshots QUALIFY rank() OVER (PARTITION BY filial, data_venda ORDER BY extracted_at DESC) = 1
