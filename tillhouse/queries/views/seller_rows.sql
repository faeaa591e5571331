-- The seller history (no extracted_at) and its snapshots, with dates and amounts read.
SELECT * EXCLUDE (amounts), amounts[1] AS amount, amounts[2] AS seller_share, amounts[3] AS supervisor_share,
       date_trunc('month', sale_date)::DATE AS sale_month
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(data_venda, '\d\d/\d\d/\d{4}') AND NOT suffix(data_venda, '0000')
                THEN try_strptime(data_venda, '%d/%m/%Y')::DATE END AS sale_date,
           [CASE WHEN regexp_full_match(bare, '-?\d*,?\d*') AND regexp_matches(bare, '\d')
                 THEN try_cast(replace(bare, ',', '.') AS DECIMAL(18, 2)) END
            FOR bare IN [regexp_replace(replace(printed, 'R$', ''), '[\s\pZ\v\x85.]', '', 'g')
                         FOR printed IN [valor_total, comissao_vendedor, comissao_supervisor]]] AS amounts,
           coalesce(nullif(ltrim(numero_venda, '0'), ''), '0') AS sale_number,
           upper(trim(regexp_replace(cliente, '[\s\pZ\v\x85]+', ' ', 'g'))) AS customer
    FROM (FROM seller_master UNION ALL BY NAME FROM seller_batches)
)
