SELECT order_id, order_date, first_shipped, (first_shipped - order_date)::INT AS days_to_ship,
       first_shipped IS NOT NULL AS dispatched
FROM (
    SELECT DISTINCT order_id, order_date,
           (SELECT min(shipped_date) FROM shipments
            WHERE shipments.order_id = placed.order_id
              AND shipped_date - order_date BETWEEN 0 AND 30) AS first_shipped
    FROM purchase_orders placed
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL
)
