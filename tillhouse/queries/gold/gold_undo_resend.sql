SELECT data, n_venda, c_digo, descri_o, grupo, qtd, desconto_r, valor_r, forma_pgto, pago, observa_o, canal,
       filial, restored
FROM (
    SELECT *, first(is_bad) OVER (PARTITION BY filial, data ORDER BY extracted_at DESC NULLS LAST) AS restored
    FROM (
        SELECT *, coalesce(extracted_at >= '2024-03-05 12:00:00' AND extracted_at < '2024-03-07', false) AS is_bad
        FROM detail_rows
    )
)
WHERE NOT is_bad
QUALIFY rank() OVER (PARTITION BY filial, data ORDER BY extracted_at DESC NULLS LAST) = 1
