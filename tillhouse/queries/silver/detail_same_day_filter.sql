SELECT filial, extracted_at, sale_date, n_venda, c_digo, qtd, valor_r
FROM detail_rows WHERE sale_date = batch_date
