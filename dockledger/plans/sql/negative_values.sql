SELECT *
FROM (
    SELECT 'suppliers' AS table_name, 'lead_time_days' AS column_name,
           supplier_id AS id_number, NULL::VARCHAR AS id_text, lead_time_days::DOUBLE AS bad_value
    FROM suppliers
    UNION ALL
    SELECT 'suppliers', 'quality_score', supplier_id, NULL, quality_score FROM suppliers
    UNION ALL
    SELECT 'purchase_orders', 'qty_ordered', order_id, NULL, qty_ordered FROM purchase_orders
    UNION ALL
    SELECT 'purchase_orders', 'unit_price', order_id, NULL, unit_price FROM purchase_orders
    UNION ALL
    SELECT 'shipments', 'qty_delivered', NULL, shipment_id, qty_delivered FROM shipments
)
WHERE bad_value < 0
