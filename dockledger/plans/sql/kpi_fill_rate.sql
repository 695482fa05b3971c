SELECT supplier_id, supplier_name, strftime(month, '%Y-%m') AS year_month,
       (SELECT coalesce(sum(qty_delivered), 0)
        FROM shipments
        WHERE shipments.supplier_id = ordered.supplier_id
          AND date_trunc('month', delivered_date) = ordered.month) / nullif(units, 0) AS fill_rate
FROM (
    SELECT supplier_id, date_trunc('month', order_date) AS month, sum(qty_ordered) AS units
    FROM purchase_orders
    GROUP BY ALL
) ordered
JOIN $dim_supplier USING (supplier_id)
