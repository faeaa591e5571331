SELECT data, n_venda, c_digo, descri_o, grupo, qtd, desconto_r, valor_r, forma_pgto, pago, observa_o, canal,
       filial
FROM detail_gold
