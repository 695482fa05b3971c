WITH monthly AS (
    SELECT supplier_id, year_month, (year_month || '-01')::DATE AS month, min(on_time_rate) AS rate
    FROM $kpi_on_time_rate
    WHERE year_month IS NOT NULL
    GROUP BY ALL
),
misses AS (
    SELECT *,
           date_diff('month', lag(month) OVER (PARTITION BY supplier_id ORDER BY month), month)
               AS gap
    FROM monthly
    WHERE round(rate, 9) < 0.95
)
SELECT supplier_id, min(year_month) AS first_month, max(year_month) AS last_month,
       count(*)::INT AS month_count, min(rate) AS worst_rate,
       max(month) = (SELECT max(month) FROM monthly) AS ongoing
FROM (
    SELECT *, count(*) FILTER (gap > 1) OVER (PARTITION BY supplier_id ORDER BY month) AS streak
    FROM misses
)
GROUP BY supplier_id, streak
