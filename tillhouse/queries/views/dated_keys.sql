SELECT object_key, if(parts[1] = 'venda_detalhado', 'detail', 'seller') AS feed,
       if(len(parts) = 3, parts[2], 'default') AS filial,
       try_cast(regexp_extract(parts[-1], '\d{4}-\d\d-\d\d') AS DATE) AS batch_date
FROM (
    SELECT object_key, string_split(object_key, '/') AS parts
    FROM (SELECT object_key FROM bronze_objects UNION SELECT object_key FROM report_pages
          UNION SELECT object_key FROM sheet_rows)
    WHERE regexp_full_match(object_key, 'venda_detalhado/([^/]+/)?venda_detalhada_\d{4}-\d\d-\d\d\.xlsx')
       OR regexp_full_match(object_key, 'venda_vendedores/([^/]+/)?venda_vendedores_\d{4}-\d\d-\d\d\.pdf')
)
WHERE batch_date >= DATE '0001-01-01'
