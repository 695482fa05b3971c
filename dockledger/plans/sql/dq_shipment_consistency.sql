SELECT supplier_id, count(*) AS shipment_rows,
       count(*) FILTER (delivered_date < shipped_date) AS delivered_before_shipped,
       count(*) FILTER (defect_units > qty_delivered) AS defects_over_quantity,
       count(*) FILTER (shipped_date < first_ordered) AS shipped_before_ordered,
       count(*) FILTER (NOT list_contains(named, supplier_id)) AS other_supplier
FROM shipments
LEFT JOIN (
    SELECT order_id, min(order_date) AS first_ordered,
           list(supplier_id) FILTER (supplier_id IS NOT NULL) AS named
    FROM purchase_orders
    GROUP BY ALL
) USING (order_id)
GROUP BY ALL
