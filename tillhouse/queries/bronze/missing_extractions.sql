SELECT feed, filial, batch_date, n_runs, count(DISTINCT modified_at) AS n_files,
       if(n_files = 0, 'missing', 'partial') AS status
FROM requests LEFT JOIN (FROM raw_files WHERE size_bytes > 0) USING (feed, filial, batch_date)
GROUP BY feed, filial, batch_date, n_runs
HAVING n_files < n_runs
