WITH latest AS (
    SELECT filial, data_venda, extracted_at, count(*) AS n_rows,
           coalesce(batch_date BETWEEN '2024-03-04' AND '2024-03-06', false) AS is_missed
    FROM seller_rows
    GROUP BY filial, data_venda, extracted_at, is_missed
    QUALIFY row_number() OVER (PARTITION BY filial, data_venda, is_missed
                               ORDER BY extracted_at DESC NULLS LAST) = 1
)
SELECT filial, data_venda,
       CASE WHEN gold.n_rows IS NULL THEN 'inserted' WHEN gold.extracted_at >= missed.extracted_at THEN 'kept'
            ELSE 'replaced' END AS action,
       coalesce(gold.n_rows, 0) AS rows_before, if(action = 'kept', gold.n_rows, missed.n_rows) AS rows_after
FROM (FROM latest WHERE is_missed) AS missed
LEFT JOIN (FROM latest WHERE NOT is_missed) AS gold USING (filial, data_venda)
