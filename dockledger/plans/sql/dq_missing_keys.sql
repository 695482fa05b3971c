SELECT *, count(*) AS child_rows
FROM (
    SELECT 'contracts' AS child_table, 'supplier_id' AS column_name, supplier_id AS missing_id
    FROM contracts ANTI JOIN suppliers USING (supplier_id)
    UNION ALL SELECT 'purchase_orders', 'supplier_id', supplier_id
    FROM purchase_orders ANTI JOIN suppliers USING (supplier_id)
    UNION ALL SELECT 'shipments', 'supplier_id', supplier_id
    FROM shipments ANTI JOIN suppliers USING (supplier_id)
    UNION ALL SELECT 'purchase_orders', 'contract_id', contract_id
    FROM purchase_orders ANTI JOIN contracts USING (contract_id) WHERE contract_id IS NOT NULL
    UNION ALL SELECT 'shipments', 'order_id', order_id
    FROM shipments ANTI JOIN purchase_orders USING (order_id)
)
GROUP BY ALL
