SELECT filial,
       row_number() OVER (PARTITION BY filial ORDER BY data, n_venda, c_digo, descri_o, qtd, valor_r) AS row_no,
       data, n_venda, c_digo, descri_o, qtd, valor_r
FROM detail_master
QUALIFY row_no <= 5
