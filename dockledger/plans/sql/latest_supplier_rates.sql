SELECT *
FROM (SELECT DISTINCT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
LEFT JOIN (
    SELECT DISTINCT ON (supplier_id) supplier_id, year_month AS on_time_month, on_time_rate
    FROM $kpi_on_time_rate
    WHERE year_month IS NOT NULL
    ORDER BY year_month DESC, on_time_rate DESC
) USING (supplier_id)
LEFT JOIN (
    SELECT DISTINCT ON (supplier_id) supplier_id, year_month AS fill_month, fill_rate
    FROM $kpi_fill_rate
    WHERE year_month IS NOT NULL
    ORDER BY year_month DESC, fill_rate DESC
) USING (supplier_id)
