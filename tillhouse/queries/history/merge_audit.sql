WITH versions AS (
    SELECT feed, filial, date_text, coalesce(extracted_at, '-infinity') AS since, count(*) AS n_rows,
           lead(extracted_at, 1, 'infinity') OVER (PARTITION BY feed, filial, date_text
                                                   ORDER BY extracted_at NULLS FIRST) AS until
    FROM feed_rows GROUP BY feed, filial, date_text, extracted_at
)
SELECT feed, filial, extracted_at,
       sum(if(since < extracted_at AND until >= extracted_at, n_rows, 0))::BIGINT AS rows_before,
       count(*) FILTER (since = extracted_at) AS n_dates,
       sum(if(until = extracted_at, n_rows, 0))::BIGINT AS rows_removed,
       sum(if(since = extracted_at, n_rows, 0))::BIGINT AS rows_added,
       sum(if(since <= extracted_at AND until > extracted_at, n_rows, 0))::BIGINT AS rows_after
FROM (SELECT DISTINCT feed, filial, extracted_at FROM feed_rows WHERE extracted_at IS NOT NULL)
JOIN versions USING (feed, filial)
GROUP BY feed, filial, extracted_at
