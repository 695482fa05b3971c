SELECT kpi, filter_id, supplier_id, month, rate,
       avg(rate) OVER (
           PARTITION BY kpi, filter_id, supplier_id ORDER BY month, rate
           ROWS BETWEEN smoothing_months - 1 PRECEDING AND CURRENT ROW
       ) AS smooth,
       if(kpi = 'on_time', on_time_target, fill_target) AS target
FROM (
    SELECT * REPLACE (
        if(clip_rates AND rate IS NOT NULL, least(greatest(rate, 0), 1), rate) AS rate
    )
    FROM $resolve_supplier_filters
    JOIN $filter_settings USING (filter_id)
    JOIN $supplier_rate_series USING (supplier_id)
)
