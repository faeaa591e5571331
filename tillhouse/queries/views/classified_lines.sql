SELECT *, coalesce(header[1], 'Desconhecido') AS vendedor, header[2] AS supervisor
FROM (
    SELECT *, regexp_split_to_array(
                  last_value(if(outcome = 'header', line, NULL) IGNORE NULLS)
                      OVER (PARTITION BY object_key, modified_at ORDER BY page_no, line_no),
                  '[\s\pZ\v\x85]{2,}') AS header
    FROM (
        SELECT *, CASE WHEN is_terminator THEN 'terminator' WHEN awaiting AND is_noise THEN 'noise'
                       WHEN is_sale THEN 'sale' WHEN awaiting THEN 'header' ELSE 'ignored' END AS outcome
        FROM (
            SELECT *, coalesce(
                last_value(CASE WHEN is_terminator THEN true WHEN NOT (is_sale OR is_noise) THEN false END
                           IGNORE NULLS)
                OVER (PARTITION BY object_key, modified_at ORDER BY page_no, line_no
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS awaiting
            FROM report_lines
        )
    )
)
