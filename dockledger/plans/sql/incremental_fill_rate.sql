SELECT supplier_id, strftime(date, '%Y-%m') AS year_month,
       sum(ordered)::BIGINT AS qty_ordered, sum(delivered)::BIGINT AS qty_delivered,
       qty_delivered / nullif(qty_ordered, 0) AS fill_rate,
       CASE WHEN NOT bool_or(is_order AND is_old) THEN 'inserted'
            WHEN qty_ordered = sum(ordered) FILTER (is_old)
             AND qty_delivered = sum(delivered) FILTER (is_old) THEN 'unchanged'
            ELSE 'updated' END AS change_type
FROM (
    SELECT supplier_id, order_date AS date, true AS is_order, loaded_at < '2025-12-01' AS is_old,
           coalesce(qty_ordered, 0) AS ordered, 0 AS delivered
    FROM purchase_orders
    UNION ALL
    SELECT supplier_id, delivered_date, false, loaded_at < '2025-12-01',
           0, coalesce(qty_delivered, 0)
    FROM shipments
)
WHERE date IS NOT NULL AND supplier_id IN (SELECT supplier_id FROM suppliers)
GROUP BY 1, 2
HAVING bool_or(is_order)
