SELECT * FROM shipments
WHERE shipment_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY shipment_id
    ORDER BY loaded_at DESC, delivered_date DESC, qty_delivered DESC, defect_units DESC,
             shipped_date DESC, order_id DESC, supplier_id DESC
) = 1
