SELECT supplier_id, delivered_date AS date,
       coalesce(sum(qty_delivered), 0)::BIGINT AS qty_delivered,
       coalesce(sum(defect_units), 0)::BIGINT AS defect_units,
       avg(is_on_time::INT) AS on_time
FROM $judged_shipments
WHERE delivered_date IS NOT NULL
GROUP BY ALL
