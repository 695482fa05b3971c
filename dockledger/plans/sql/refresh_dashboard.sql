SELECT kpi, month, raw_rate,
       if(raw_rate IS NULL, NULL, least(greatest(raw_rate, 0), 1)) AS rate,
       avg(rate) OVER (PARTITION BY kpi ORDER BY month ROWS 2 PRECEDING) AS smooth,
       if(kpi = 'leakage', NULL, 0.95::DOUBLE) AS target
FROM (
    SELECT kpi, month, rate AS raw_rate FROM $supplier_rate_series WHERE supplier_id = 'All'
    UNION ALL
    SELECT 'leakage', (year_month || '-01')::DATE, leakage_rate
    FROM $kpi_spend_leakage
    WHERE year_month IS NOT NULL
)
