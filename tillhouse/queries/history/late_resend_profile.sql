SELECT feed, batch_date - sale_date AS lag_days, count(*) AS n_rows,
       count(DISTINCT (filial, extracted_at)) AS n_snapshots, count(DISTINCT filial) AS n_branches
FROM feed_rows WHERE extracted_at IS NOT NULL
GROUP BY ALL
