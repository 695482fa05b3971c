WITH live AS (SELECT * FROM $current_orders WHERE order_date IS NOT NULL AND qty_ordered > 0),
order_months AS (
    SELECT *, last_day(unnest(generate_series(
               date_trunc('month', order_date), max(order_date) OVER (), INTERVAL 1 MONTH
           ))) AS month_end
    FROM live
),
standing AS (
    SELECT due.order_id, due.supplier_id, order_date, month_end,
           any_value(qty_ordered) - coalesce(sum(qty_delivered), 0) AS shortfall
    FROM order_months due
    LEFT JOIN $upsert_shipments sent ON sent.order_id = due.order_id AND delivered_date <= month_end
    GROUP BY ALL
)
SELECT supplier_id, month_end, count(*) AS open_orders, sum(shortfall)::BIGINT AS open_units,
       max(month_end - order_date)::INT AS oldest_age_days
FROM standing
WHERE shortfall > 0
GROUP BY ALL
