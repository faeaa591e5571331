SELECT feed, filial, batch_date, n_runs, extracted_at, count(*) AS n_rows, count(DISTINCT [date_text]) AS n_dates
FROM feed_rows
JOIN (
    SELECT feed, filial, batch_date, count(DISTINCT extracted_at) AS n_runs, max(extracted_at) AS extracted_at
    FROM feed_rows GROUP BY ALL
) USING (feed, filial, batch_date, extracted_at)
GROUP BY ALL
