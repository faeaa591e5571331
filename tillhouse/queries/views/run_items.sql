-- DuckDB's lower() drops the dot of İ, which Unicode's full case mapping keeps as a mark.
SELECT *, lower(replace(perfil, 'İ', 'i' || chr(775))) AS branch_name,
       regexp_replace(branch_name, '[^\pL\pN]', '_', 'g') AS filial
FROM (
    SELECT run_id, started_at, generate_subscripts(items, 1) - 1 AS item_no, unnest(items) AS perfil
    FROM (
        SELECT *, CASE WHEN len(kept) > 0 THEN kept ELSE ['default'] END AS items
        FROM (
            SELECT *, [regexp_replace(item, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')
                       FOR item IN string_split(perfis, ',') IF regexp_matches(item, '[^\s\pZ\v\x85]')] AS kept
            FROM refresh_runs
        )
    )
)
