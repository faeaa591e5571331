SELECT filial, branch_name, count(DISTINCT run_id) AS n_runs,
       min(started_at) AS first_seen, max(started_at) AS last_seen
FROM run_items
WHERE filial IN (SELECT filial FROM run_items GROUP BY filial HAVING count(DISTINCT branch_name) > 1)
GROUP BY ALL
