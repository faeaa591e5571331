SELECT feed, filial, batch_date, prefix || stem || batch_date || extension AS bronze_key,
       prefix || stem || batch_date || '.parquet' AS silver_key, prefix || master AS gold_key
FROM requests
