WITH latest AS (
    SELECT filter_id, kpi, rate
    FROM $resolve_supplier_filters
    JOIN $supplier_rate_series USING (supplier_id)
    QUALIFY row_number() OVER (
        PARTITION BY filter_id, kpi
        ORDER BY month DESC, try_cast(supplier_id AS BIGINT) DESC, rate DESC NULLS LAST
    ) = 1
),
cards AS (
    SELECT filter_id, kpi,
           CASE kpi
               WHEN 'utilization' THEN (
                   SELECT avg(utilization_ratio) FROM $kpi_contract_utilization
               )
               WHEN 'leakage' THEN (
                   SELECT leakage_rate FROM $kpi_spend_leakage
                   WHERE year_month IS NOT NULL ORDER BY year_month DESC LIMIT 1
               )
               ELSE rate
           END AS value
    FROM (
        SELECT filter_id, unnest(['on_time', 'fill_rate', 'utilization', 'leakage']) AS kpi
        FROM dashboard_filters
    )
    LEFT JOIN latest USING (filter_id, kpi)
)
SELECT *,
       coalesce(printf('%.1f%%', round_even(round(value * 1000, 8), 0) / 10 + 0.0), '—') AS display
FROM cards
