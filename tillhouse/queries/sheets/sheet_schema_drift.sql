WITH workbooks AS (
    SELECT *, row_number() OVER (PARTITION BY filial ORDER BY batch_date, modified_at, object_key) AS place
    FROM (SELECT DISTINCT object_key, modified_at FROM sheet_columns) JOIN dated_keys USING (object_key)
), placed AS (
    FROM workbooks JOIN sheet_columns USING (object_key, modified_at)
)
SELECT object_key, modified_at, column_name, filial,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change,
       old_type, new_type
FROM (SELECT filial, place, column_name, column_type AS new_type FROM placed)
FULL JOIN (SELECT filial, place + 1 AS place, column_name, column_type AS old_type FROM placed)
    USING (filial, place, column_name)
JOIN workbooks USING (filial, place)
WHERE place > 1
  AND (old_type IS NULL OR new_type IS NULL OR (old_type != new_type AND 'void' NOT IN (old_type, new_type)))
