SELECT extraction_id, response_id,
       coalesce(nullif(regexp_replace(branch_name, '[^\pL\pN]', '_', 'g'), ''), 'default') AS filial,
       'venda_vendedores/' || if(filial = 'default', '', filial || '/') || 'venda_vendedores_'
           || received_at::DATE || '.pdf' AS object_key,
       octet_length(payload) AS size_bytes, sha256(payload) AS sha256
FROM (SELECT *, lower(replace(perfil, 'İ', 'i' || chr(775))) AS branch_name FROM picked_responses)
