WITH judged AS (
    SELECT placed.order_id, placed.supplier_id, order_date,
           sum(qty_delivered) >= any_value(qty_ordered) AS is_whole,
           bool_and(coalesce(delivered_date - shipped_date <= allowed_days, false)) AS is_punctual
    FROM $current_orders placed
    JOIN (SELECT supplier_id, max(lead_time_days) AS allowed_days FROM suppliers GROUP BY ALL)
        USING (supplier_id)
    LEFT JOIN $upsert_shipments sent
      ON sent.order_id = placed.order_id AND delivered_date NOT NULL AND qty_delivered NOT NULL
    WHERE order_date IS NOT NULL AND qty_ordered > 0 AND allowed_days IS NOT NULL
    GROUP BY ALL
)
SELECT supplier_id, strftime(order_date, '%Y-%m') AS year_month, count(*) AS orders,
       count(*) FILTER (is_whole) AS in_full_orders,
       count(*) FILTER (is_whole AND is_punctual) AS on_time_in_full_orders,
       on_time_in_full_orders / count(*) AS on_time_in_full_rate
FROM judged
GROUP BY 1, 2
