WITH RECURSIVE plain AS (
    SELECT *, coalesce(nullif(trim(regexp_replace(lower(label || if(copies > 0, '.' || copies, '')),
                                                  '[^a-z0-9]+', '_', 'g'), '_'), ''), 'col_' || col_no) AS name
    FROM (
        SELECT *, row_number() OVER (PARTITION BY object_key, modified_at, label ORDER BY col_no) - 1 AS copies
        FROM (SELECT *, coalesce(nullif(cell_text, ''), 'Unnamed: ' || col_no) AS label
              FROM sheet_cells WHERE row_no = 0)
    )
), named AS (
    SELECT object_key, modified_at, col_no, cell_text, [name] AS taken FROM plain WHERE col_no = 0
    UNION ALL
    SELECT object_key, modified_at, plain.col_no, plain.cell_text,
           list_append(taken, [candidate
                               FOR candidate IN [name] || [name || '_' || n FOR n IN range(2, len(taken) + 3)]
                               IF NOT list_contains(taken, candidate)][1])
    FROM named JOIN plain USING (object_key, modified_at)
    WHERE plain.col_no = named.col_no + 1
)
SELECT object_key, modified_at, col_no, cell_text AS header, taken[-1] AS column_name FROM named
