SELECT object_key, modified_at, col_no, column_name,
       CASE WHEN count(kind) = 0 THEN 'void'
            WHEN bool_and(kind = 'number') THEN
                if(bool_and(number = floor(number) AND abs(number) < 2 ** 63), 'bigint', 'double')
            WHEN bool_and(kind = 'boolean') THEN 'boolean'
            WHEN bool_and(kind = 'date') THEN 'timestamp'
            ELSE 'string' END AS column_type,
       count(kind) AS n_values, any_value(n_rows) - count(kind) AS n_nulls
FROM sheet_headers
JOIN (SELECT object_key, modified_at, count(*) - 1 AS n_rows FROM sheet_rows WHERE sheet_no = 0 GROUP BY ALL)
    USING (object_key, modified_at)
LEFT JOIN (SELECT *, try_cast(cell_text AS DOUBLE) AS number FROM sheet_cells
           WHERE row_no > 0 AND kind IN ('text', 'number', 'boolean', 'date'))
    USING (object_key, modified_at, col_no)
GROUP BY object_key, modified_at, col_no, column_name
