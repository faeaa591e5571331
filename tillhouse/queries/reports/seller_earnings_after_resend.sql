SELECT filial, vendedor, count(*) AS n_sales, coalesce(sum(amounts[1]), 0)::DECIMAL(28, 2) AS revenue,
       coalesce(sum(amounts[2]), 0)::DECIMAL(28, 2) AS seller_commission,
       coalesce(sum(amounts[3]), 0)::DECIMAL(28, 2) AS supervisor_commission
FROM (
    SELECT filial, vendedor, amounts FROM latest_report_sales
    UNION ALL
    SELECT filial, vendedor, [amount, seller_share, supervisor_share]
    FROM seller_history ANTI JOIN latest_report_sales USING (filial, data_venda)
)
GROUP BY ALL
