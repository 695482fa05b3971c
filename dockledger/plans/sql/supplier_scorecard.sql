SELECT * REPLACE (spend::DOUBLE AS spend), rank() OVER (ORDER BY spend DESC) AS spend_rank
FROM (
    SELECT id AS supplier_id,
           (SELECT avg(on_time_rate) FROM $kpi_on_time_rate
            WHERE supplier_id = id AND year_month IS NOT NULL) AS on_time_rate,
           (SELECT avg(fill_rate) FROM $kpi_fill_rate
            WHERE supplier_id = id AND year_month IS NOT NULL) AS fill_rate,
           (SELECT avg(utilization_ratio) FROM $kpi_contract_utilization
            WHERE supplier_id = id) AS utilization_ratio,
           (SELECT coalesce(sum(order_value), 0) FROM $valued_orders
            WHERE supplier_id = id) AS spend,
           (SELECT sum(defect_units) / nullif(sum(qty_delivered), 0) FROM shipments
            WHERE supplier_id = id AND defect_units IS NOT NULL AND qty_delivered IS NOT NULL)
               AS defect_rate
    FROM (SELECT DISTINCT supplier_id AS id FROM suppliers WHERE supplier_id IS NOT NULL)
)
