SELECT feed, filial, CASE WHEN is_name THEN gold_key END AS gold_key, CASE WHEN is_name THEN n_rows END AS n_rows,
       CASE WHEN is_name THEN n_dates END AS n_dates, CASE WHEN is_name THEN amount END AS amount
FROM (
    SELECT feed, filial, concat_ws('/', folder, nullif(filial, 'default'), file_name) AS gold_key,
           count(*) AS n_rows, count(DISTINCT [date_text]) AS n_dates,
           coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount,
           regexp_full_match(filial, '[\pL\pN_]+') AND strlen(filial) < 256 AS is_name
    FROM (
        SELECT 'detail' AS feed, 'venda_detalhado' AS folder, 'master_vendas_detalhada.parquet' AS file_name,
               filial, data AS date_text, amount
        FROM detail_gold
        UNION ALL
        SELECT 'seller', 'venda_vendedores', 'master_venda_vendedores.parquet', filial, data_venda, amount
        FROM seller_gold
    )
    GROUP BY feed, folder, file_name, filial
)
