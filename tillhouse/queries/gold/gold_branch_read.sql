SELECT data, n_venda, c_digo::VARCHAR AS c_digo, descri_o, grupo, qtd::DOUBLE AS qtd, desconto_r, valor_r,
       forma_pgto, pago, observa_o, filial
FROM detail_master WHERE filial IN ('default', '01', 'são_brisal___2')
