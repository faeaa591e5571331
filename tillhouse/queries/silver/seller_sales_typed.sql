SELECT filial, extracted_at, vendedor, cliente, tipo_venda, numero_venda, sale_date, amount AS valor_total,
       seller_share AS comissao_vendedor, supervisor_share AS comissao_supervisor,
       sale_date IS NOT NULL AND list_count([amount, seller_share, supervisor_share]) = 3 AS is_valid
FROM seller_snapshots
