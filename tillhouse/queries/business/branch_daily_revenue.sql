WITH days AS (
    SELECT filial, sale_date, count(vendedor) AS n_sales, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM (
        SELECT filial, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
        FROM seller_history GROUP BY filial
    ) LEFT JOIN seller_history USING (filial, sale_date)
    GROUP BY ALL
)
SELECT *,
       sum(revenue) OVER (PARTITION BY filial, last_day(sale_date) ORDER BY sale_date)::DECIMAL(28, 2)
           AS month_to_date,
       sum(revenue) OVER (PARTITION BY filial ORDER BY sale_date RANGE INTERVAL 6 DAYS PRECEDING)::DECIMAL(28, 2)
           AS last_7_days,
       (SELECT revenue FROM days AS earlier
        WHERE earlier.filial = days.filial AND earlier.sale_date = days.sale_date - 7) AS week_before
FROM days
