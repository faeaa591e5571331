WITH days AS (
    SELECT DISTINCT feed, filial, sale_date FROM feed_rows WHERE extracted_at IS NULL AND sale_date IS NOT NULL
)
SELECT *, gap_end - gap_start + 1 AS n_days,
       (SELECT count(*) FROM days
        WHERE days.filial = gaps.filial AND days.feed != gaps.feed
          AND sale_date BETWEEN gap_start AND gap_end) AS days_in_other_feed
FROM (
    SELECT feed, filial, sale_date + 1 AS gap_start,
           lead(sale_date) OVER (PARTITION BY feed, filial ORDER BY sale_date) - 1 AS gap_end
    FROM days
) AS gaps
WHERE gap_start <= gap_end
