WITH own AS (
    SELECT kpi, supplier_id::VARCHAR AS supplier_id, (year_month || '-01')::DATE AS month, rate
    FROM (
        SELECT 'on_time' AS kpi, supplier_id, year_month, on_time_rate AS rate
        FROM $kpi_on_time_rate
        UNION ALL
        SELECT 'fill_rate', supplier_id, year_month, fill_rate FROM $kpi_fill_rate
    )
    WHERE year_month IS NOT NULL
)
SELECT * FROM own
UNION ALL
SELECT kpi, 'All', month, avg(rate) FROM own GROUP BY kpi, month
