SELECT 'on_time' AS export_name, supplier_id, year_month, on_time_rate AS rate
FROM $kpi_on_time_rate
UNION ALL BY NAME
SELECT 'fill_rate' AS export_name, supplier_id, year_month, fill_rate AS rate
FROM $kpi_fill_rate
UNION ALL BY NAME
SELECT 'leakage' AS export_name, * EXCLUDE (leakage_rate), leakage_rate AS rate
FROM $kpi_spend_leakage
