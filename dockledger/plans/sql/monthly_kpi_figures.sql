-- The mean rate per KPI, supplier and month, which is what a month's close freezes.
SELECT kpi, supplier_id, year_month, avg(rate) AS rate
FROM (
    SELECT 'on_time' AS kpi, supplier_id, year_month, on_time_rate AS rate FROM $kpi_on_time_rate
    UNION ALL SELECT 'fill_rate', supplier_id, year_month, fill_rate FROM $kpi_fill_rate
    UNION ALL SELECT 'leakage', NULL, year_month, leakage_rate FROM $kpi_spend_leakage
)
WHERE year_month IS NOT NULL
GROUP BY ALL
