SELECT supplier_id, date,
       coalesce(sum(qty_ordered), 0)::BIGINT AS qty_ordered,
       coalesce(sum(order_value), 0) AS order_value,
       coalesce(sum(qty_delivered), 0)::BIGINT AS qty_delivered,
       coalesce(sum(defect_units), 0)::BIGINT AS defect_units,
       coalesce(avg(is_on_time::INT), 0) AS on_time
FROM (
    SELECT supplier_id, order_date AS date, qty_ordered, order_value FROM $valued_orders
    UNION ALL BY NAME
    SELECT supplier_id, delivered_date AS date, qty_delivered, defect_units, is_on_time
    FROM $judged_shipments
)
WHERE supplier_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
