SELECT feed, date_trunc('hour', modified_at) AS hour_start, count(*) AS n_files,
       sum(size_bytes)::BIGINT AS size_bytes,
       count(*) FILTER (if(feed = 'seller', file_format != 'pdf', file_format NOT IN ('ooxml', 'biff')))
           AS n_wrong_format,
       count(*) FILTER (modified_at::DATE > batch_date) AS n_late
FROM raw_files WHERE feed IS NOT NULL
GROUP BY ALL
