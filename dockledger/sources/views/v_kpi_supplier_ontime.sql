-- Repeated orders and supplier rows are weights. Deriving the join key afresh, with explode, lets
-- Spark split a hot one.
WITH dated_orders AS (
    SELECT order_id AS id, count(*) AS order_rows
    FROM $schema.fact_order
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY order_id
),
transits AS (
    SELECT supplier_id, trunc(delivered_date, 'month') AS month,
           datediff(delivered_date, shipped_date) AS transit_days, sum(order_rows) AS shipments
    FROM $schema.fact_shipment
    JOIN (SELECT explode(array(id)) AS order_id, order_rows FROM dated_orders) USING (order_id)
    GROUP BY ALL
),
lead_times AS (
    SELECT supplier_id, supplier_name, lead_time_days, count(*) AS versions
    FROM $schema.dim_supplier
    GROUP BY ALL
)
SELECT supplier_id, supplier_name, date_format(month, 'yyyy-MM') AS year_month,
       sum(if(transit_days <= lead_time_days, shipments * versions, 0))
           / sum(shipments * versions) AS on_time_rate
FROM transits JOIN lead_times USING (supplier_id)
GROUP BY supplier_id, supplier_name, month
