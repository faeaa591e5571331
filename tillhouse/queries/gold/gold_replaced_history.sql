SELECT history.filial, history.data, n_venda, c_digo, descri_o, qtd, valor_r, replaced_at
FROM detail_master AS history
JOIN (SELECT filial, data, min(extracted_at) AS replaced_at FROM detail_batches GROUP BY ALL) AS resent
    ON history.filial = resent.filial AND history.data IS NOT DISTINCT FROM resent.data
