SELECT feed, filial, max(sale_date) AS last_sale_date, max(extracted_at) AS last_extracted_at,
       today - last_sale_date AS days_behind, days_behind IS NULL OR days_behind > 1 AS is_stale
FROM (SELECT DISTINCT filial, unnest(['detail', 'seller']) AS feed, max(batch_date) OVER () AS today
      FROM feed_rows)
LEFT JOIN feed_rows USING (feed, filial)
GROUP BY feed, filial, today
