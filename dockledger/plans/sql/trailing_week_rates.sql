SELECT today.supplier_id, today.date, count(*)::INT AS active_days,
       sum(other.qty_ordered)::BIGINT AS qty_ordered_7d,
       sum(other.qty_delivered)::BIGINT AS qty_delivered_7d,
       sum(other.defect_units)::BIGINT AS defect_units_7d,
       qty_delivered_7d / nullif(qty_ordered_7d, 0) AS fill_rate_7d,
       defect_units_7d / nullif(qty_delivered_7d, 0) AS defect_rate_7d
FROM $supplier_daily_activity today
JOIN $supplier_daily_activity other
  ON other.supplier_id = today.supplier_id AND today.date - other.date BETWEEN 0 AND 6
GROUP BY 1, 2
