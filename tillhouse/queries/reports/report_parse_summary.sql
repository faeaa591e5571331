SELECT object_key, modified_at, n_pages, n_blank_pages,
       count(*) FILTER (outcome = 'sale') AS n_sales,
       count(*) FILTER (outcome = 'header') AS n_headers,
       count(*) FILTER (outcome = 'terminator') AS n_terminators,
       count(*) FILTER (outcome = 'noise') AS n_noise,
       count(*) FILTER (outcome = 'ignored') AS n_ignored,
       count(DISTINCT vendedor) FILTER (outcome = 'sale') AS n_sellers,
       count(*) FILTER (outcome = 'sale' AND vendedor = 'Desconhecido') AS n_unknown_seller
FROM (
    SELECT object_key, modified_at, count(*) AS n_pages,
           count(*) FILTER (regexp_full_match(coalesce(page_text, ''), '[\s\pZ\v\x85]*')) AS n_blank_pages
    FROM report_pages GROUP BY ALL
) LEFT JOIN classified_lines USING (object_key, modified_at)
GROUP BY ALL
