SELECT *, (appended_revenue - kept_revenue)::DECIMAL(28, 2) AS overcount,
       overcount / nullif(kept_revenue, 0) AS overcount_ratio
FROM (
    SELECT filial, count(*) AS appended_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS appended_revenue
    FROM seller_snapshots GROUP BY filial
) JOIN (
    SELECT filial, count(*) AS kept_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS kept_revenue
    FROM seller_latest_snapshots GROUP BY filial
) USING (filial)
