SELECT filial, compact, count(DISTINCT (object_key, modified_at)) AS n_reports, branch_reports, is_noise
FROM report_lines JOIN dated_keys USING (object_key)
JOIN (
    SELECT filial, count(DISTINCT (object_key, modified_at)) AS branch_reports
    FROM report_pages JOIN dated_keys USING (object_key) GROUP BY filial
) USING (filial)
WHERE NOT is_sale
GROUP BY filial, compact, branch_reports, is_noise
HAVING n_reports >= 0.9 * branch_reports
