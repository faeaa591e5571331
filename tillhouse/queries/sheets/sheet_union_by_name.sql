SELECT column_name,
       CASE WHEN types IS NULL THEN 'void' WHEN len(types) = 1 THEN types[1]
            WHEN list_sort(types) = ['bigint', 'double'] THEN 'double' ELSE 'string' END AS column_type,
       n_workbooks, n_values,
       (SELECT count(*)
        FROM sheet_rows
        SEMI JOIN (FROM sheet_rows WHERE sheet_no = 0 AND row_no = 0) USING (object_key, modified_at)
        WHERE sheet_no = 0 AND row_no > 0) - n_values AS n_nulls
FROM (
    SELECT column_name, list(DISTINCT column_type) FILTER (column_type != 'void') AS types,
           count(*) AS n_workbooks, sum(n_values)::BIGINT AS n_values
    FROM sheet_columns GROUP BY column_name
)
