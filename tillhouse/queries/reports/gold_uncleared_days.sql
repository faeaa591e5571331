WITH periods AS (
    SELECT object_key, modified_at,
           regexp_extract(line, 'Período:[\s\pZ]*(\d\d/\d\d/\d{4})[\s\pZ]*a[\s\pZ]*(\d\d/\d\d/\d{4})',
                          ['since', 'until']) AS period
    FROM report_lines WHERE period['since'] != ''
    QUALIFY row_number() OVER (PARTITION BY object_key, modified_at ORDER BY page_no, line_no) = 1
), covered AS (
    FROM (
        SELECT filial, sale_date, count(*) AS n_sales, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
        FROM seller_history GROUP BY ALL
    ) JOIN dated_keys USING (filial) JOIN periods USING (object_key)
    WHERE sale_date BETWEEN try_strptime(period.since, '%d/%m/%Y') AND try_strptime(period.until, '%d/%m/%Y')
    QUALIFY row_number() OVER (PARTITION BY filial, sale_date
                               ORDER BY batch_date DESC, modified_at DESC, object_key DESC) = 1
)
SELECT filial, sale_date, modified_at, n_sales, revenue
FROM covered
WHERE NOT EXISTS (
    FROM report_sales AS sale
    WHERE sale.object_key = covered.object_key AND sale.modified_at = covered.modified_at
      AND sale.data_venda = strftime(covered.sale_date, '%d/%m/%Y')
)
