SELECT feature.*, earlier.date IS NULL AS is_new
FROM $build_feature_store feature
LEFT JOIN (
    SELECT supplier_id, order_date AS date FROM purchase_orders WHERE loaded_at < '2025-12-01'
    UNION
    SELECT supplier_id, delivered_date FROM $judged_shipments WHERE loaded_at < '2025-12-01'
) earlier USING (supplier_id, date)
