SELECT vendedor, cliente, tipo_venda, data_venda, numero_venda, valor_total, comissao_vendedor,
       comissao_supervisor, filial, extracted_at
FROM seller_latest_snapshots
