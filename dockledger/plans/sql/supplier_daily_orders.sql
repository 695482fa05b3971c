SELECT supplier_id, order_date AS date,
       coalesce(sum(qty_ordered), 0)::BIGINT AS qty_ordered,
       coalesce(sum(order_value), 0)::DOUBLE AS order_value
FROM $valued_orders
WHERE supplier_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
