WITH receipts AS (
    SELECT order_id, delivered_date, qty_delivered,
           sum(qty_delivered) OVER (PARTITION BY order_id ORDER BY delivered_date) AS so_far
    FROM $upsert_shipments
    WHERE delivered_date IS NOT NULL AND qty_delivered IS NOT NULL
)
SELECT order_id, supplier_id, order_date, qty_ordered,
       coalesce(sum(qty_delivered), 0)::BIGINT AS qty_received,
       CASE WHEN coalesce(qty_ordered, 0) <= 0 THEN 'void'
            WHEN qty_received >= qty_ordered THEN 'complete'
            WHEN qty_received > 0 THEN 'partial'
            ELSE 'open' END AS status,
       if(status = 'complete', min(delivered_date) FILTER (so_far >= qty_ordered), NULL)
           AS completed_date
FROM $current_orders
LEFT JOIN receipts USING (order_id)
GROUP BY 1, 2, 3, 4
