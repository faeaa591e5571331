SELECT *, fields.*,
       [CASE WHEN regexp_full_match(bare, '\d*,?\d*') AND regexp_matches(bare, '\d')
             THEN try_cast(replace(bare, ',', '.') AS DECIMAL(18, 2)) END
        FOR bare IN [regexp_replace(printed, 'R\$|[\s\pZ\v\x85.]', '', 'g')
                     FOR printed IN [fields.valor_total, fields.comissao_vendedor, fields.comissao_supervisor]]
       ] AS amounts
FROM classified_lines LEFT JOIN dated_keys USING (object_key)
WHERE outcome = 'sale'
