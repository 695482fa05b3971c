SELECT shipment.supplier_id, supplier_name, strftime(delivered_date, '%Y-%m') AS year_month,
       avg(is_on_time::INT) AS on_time_rate
FROM $judged_shipments shipment
JOIN purchase_orders USING (order_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
