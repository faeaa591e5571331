SELECT object_key, modified_at, row_no, generate_subscripts(cells, 1) - 1 AS col_no,
       unnest(cells, recursive := true)
FROM sheet_rows WHERE sheet_no = 0
