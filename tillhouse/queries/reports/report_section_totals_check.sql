WITH totals AS (
    SELECT object_key, modified_at, page_no, line_no, vendedor,
           regexp_replace(regexp_extract(line, '(?is)total venda:(.*)', 1), 'R\$|[\s\pZ\v\x85.]', '', 'g') AS bare
    FROM classified_lines WHERE outcome = 'terminator'
), closed_sales AS (
    SELECT totals.object_key, totals.modified_at, totals.page_no, totals.line_no, amounts
    FROM report_sales AS sale
    ASOF JOIN totals ON sale.object_key = totals.object_key AND sale.modified_at = totals.modified_at
                    AND (sale.page_no, sale.line_no) < (totals.page_no, totals.line_no)
)
SELECT object_key, modified_at, page_no, line_no, vendedor, count(amounts) AS n_sales,
       coalesce(sum(amounts[1]), 0)::DECIMAL(28, 2) AS parsed_total,
       CASE WHEN regexp_full_match(bare, '-?\d*,?\d*') AND regexp_matches(bare, '\d')
            THEN try_cast(replace(bare, ',', '.') AS DECIMAL(18, 2)) END AS printed_total,
       (printed_total - parsed_total)::DECIMAL(28, 2) AS difference
FROM totals LEFT JOIN closed_sales USING (object_key, modified_at, page_no, line_no)
GROUP BY object_key, modified_at, page_no, line_no, vendedor, bare
