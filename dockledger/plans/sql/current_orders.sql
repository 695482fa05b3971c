SELECT order_id, supplier_id, order_date, qty_ordered
FROM purchase_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, qty_ordered DESC, order_date DESC, supplier_id DESC
) = 1
