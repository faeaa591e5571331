SELECT filial, column_name, count(*) AS n_rows, count(*) - count(value) AS n_nulls,
       count(DISTINCT value) AS n_distinct,
       max(length(value)) FILTER (column_name IN ('data', 'descri_o', 'grupo', 'forma_pgto', 'observa_o'))
           AS max_length,
       min(number) AS min_value, max(number) AS max_value
FROM (
    SELECT *, if(column_name IN ('n_venda', 'c_digo', 'qtd', 'desconto_r', 'valor_r'), value, NULL)::DOUBLE
              AS number
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT * REPLACE (if(desconto_r = 0, 0, desconto_r) AS desconto_r,
                                if(valor_r = 0, 0, valor_r) AS valor_r) FROM detail_master)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE filial)))
)
GROUP BY filial, column_name
