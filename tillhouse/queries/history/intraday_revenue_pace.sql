SELECT filial, hour(extracted_at) AS run_hour, count(*) AS n_readings,
       sum(reported)::DECIMAL(28, 2) AS reported_revenue, sum(final)::DECIMAL(28, 2) AS final_revenue,
       reported_revenue / nullif(final_revenue, 0) AS share
FROM (
    SELECT filial, sale_date, extracted_at, coalesce(sum(amount), 0) AS reported
    FROM seller_snapshots WHERE sale_date = extracted_at::DATE GROUP BY ALL
) JOIN (
    SELECT filial, sale_date, coalesce(sum(amount), 0) AS final FROM seller_latest_snapshots GROUP BY ALL
) USING (filial, sale_date)
GROUP BY filial, run_hour
