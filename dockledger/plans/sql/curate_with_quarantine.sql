WITH judged_suppliers AS (
    SELECT supplier_id,
           CASE WHEN supplier_id IS NULL THEN 'null_supplier_id'
                WHEN supplier_name IS NULL THEN 'null_supplier_name'
                WHEN lead_time_days < 0 THEN 'negative_lead_time_days'
                WHEN quality_score < 0 THEN 'negative_quality_score' END AS reason
    FROM suppliers
)
SELECT table_name, coalesce(reason, 'curated') AS outcome, count(*) AS row_count
FROM (
    SELECT 'suppliers' AS table_name, reason FROM judged_suppliers
    UNION ALL
    SELECT 'purchase_orders',
           CASE WHEN qty_ordered < 0 THEN 'negative_qty_ordered'
                WHEN unit_price < 0 THEN 'negative_unit_price'
                WHEN supplier_id IN (SELECT supplier_id FROM judged_suppliers WHERE reason IS NULL)
                    THEN NULL
                ELSE 'unknown_supplier' END
    FROM purchase_orders
    UNION ALL
    SELECT 'shipments', if(qty_delivered < 0, 'negative_qty_delivered', NULL) FROM shipments
    UNION ALL SELECT 'contracts', NULL FROM contracts
    UNION ALL SELECT 'inventory', NULL FROM inventory
)
GROUP BY ALL
