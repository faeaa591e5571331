SELECT feed, filial, date_text, batch_date, extracted_at, count(*) AS n_rows, overwritten_by
FROM (FROM feed_rows QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY feed, filial, date_text))
JOIN (SELECT feed, filial, batch_date, max(extracted_at) AS overwritten_by FROM feed_rows GROUP BY ALL)
    USING (feed, filial, batch_date)
WHERE overwritten_by > extracted_at
GROUP BY ALL
