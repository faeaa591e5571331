SELECT feed, filial, started_at::DATE AS batch_date, count(DISTINCT run_id) AS n_runs,
       folder || if(filial = 'default', '', filial || '/') AS prefix, stem, extension, master
FROM run_items, (
    VALUES ('detail', 'venda_detalhado/', 'venda_detalhada_', '.xlsx', 'master_vendas_detalhada.parquet'),
           ('seller', 'venda_vendedores/', 'venda_vendedores_', '.pdf', 'master_venda_vendedores.parquet')
) AS feeds (feed, folder, stem, extension, master)
GROUP BY ALL
