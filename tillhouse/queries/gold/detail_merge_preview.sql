SELECT data, n_venda, c_digo, descri_o, grupo, qtd, desconto_r, valor_r, forma_pgto, pago, observa_o, canal,
       filial, extracted_at
FROM (FROM detail_rows QUALIFY extracted_at IS NULL OR extracted_at = max(extracted_at) OVER (PARTITION BY filial))
QUALIFY rank() OVER (PARTITION BY filial, data ORDER BY extracted_at DESC NULLS LAST) = 1
