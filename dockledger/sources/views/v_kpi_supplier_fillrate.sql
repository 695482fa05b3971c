-- Orders and deliveries are stacked, so that one aggregate brings their months together.
WITH movements AS (
    SELECT supplier_id, order_date AS day, true AS is_order, qty_ordered AS units
    FROM $schema.fact_order
    UNION ALL
    SELECT supplier_id, delivered_date, false, qty_delivered
    FROM $schema.fact_shipment
    WHERE delivered_date IS NOT NULL
),
rates AS (
    SELECT supplier_id, trunc(day, 'month') AS month,
           try_divide(sum(if(is_order, 0, units)), sum(if(is_order, units, 0))) AS fill_rate
    FROM movements
    GROUP BY ALL
    HAVING any(is_order)
)
SELECT supplier_id, supplier_name, date_format(month, 'yyyy-MM') AS year_month, fill_rate
FROM rates JOIN $schema.dim_supplier USING (supplier_id)
