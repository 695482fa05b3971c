SELECT filter_id, kpi, supplier_id, month, series.rate AS raw_rate,
       CASE WHEN clip_rates IS FALSE THEN series.rate
            WHEN series.rate < 0 THEN 0 WHEN series.rate > 1 THEN 1 ELSE series.rate END AS rate
FROM $resolve_supplier_filters
JOIN dashboard_filters USING (filter_id)
JOIN $supplier_rate_series series USING (supplier_id)
