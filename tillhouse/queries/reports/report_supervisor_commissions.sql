SELECT filial, supervisor, count(DISTINCT vendedor) AS n_sellers, count(*) AS n_sales,
       coalesce(sum(amounts[1]), 0)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(amounts[3]), 0)::DECIMAL(28, 2) AS supervisor_commission
FROM latest_report_sales
GROUP BY ALL
