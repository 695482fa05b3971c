SELECT shipment.supplier_id, supplier_name, strftime(delivered_date, '%Y-%m') AS year_month,
       count(*) AS deliveries,
       count(*) FILTER (is_on_time) AS on_time_deliveries,
       on_time_deliveries / deliveries AS on_time_rate
FROM $judged_shipments shipment
JOIN purchase_orders USING (order_id)
WHERE order_date IS NOT NULL
GROUP BY 1, 2, 3
