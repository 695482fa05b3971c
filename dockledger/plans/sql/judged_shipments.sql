-- Each shipment row once per distinct row of its supplier, and whether it kept that lead time.
SELECT shipment.*, supplier_name, country,
       coalesce(delivered_date - shipped_date <= lead_time_days, false) AS is_on_time
FROM shipments shipment
JOIN $dim_supplier USING (supplier_id)
