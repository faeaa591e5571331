-- The detailed history (no extracted_at) and its snapshots, with each row's day and its amount in cents.
SELECT *,
       CASE WHEN contains(left(data, 10), '0000') THEN NULL
            WHEN regexp_matches(data, '^\d\d/\d\d/\d{4}') THEN try_strptime(left(data, 10), '%d/%m/%Y')
            WHEN regexp_matches(data, '^\d{4}-\d\d-\d\d') THEN try_strptime(left(data, 10), '%Y-%m-%d')
       END::DATE AS sale_date,
       valor_r::VARCHAR::DECIMAL(28, 2) AS amount
FROM (FROM detail_master UNION ALL BY NAME FROM detail_batches)
