WITH rules(rule_no, table_name, rule_name, column_name, violations) AS (
    SELECT 1, 'suppliers', 'not_null', 'supplier_id', count(*)
    FROM suppliers WHERE supplier_id IS NULL
    UNION ALL SELECT 2, 'suppliers', 'not_null', 'supplier_name', count(*)
    FROM suppliers WHERE supplier_name IS NULL
    UNION ALL SELECT 3, 'suppliers', 'not_negative', 'lead_time_days', count(*)
    FROM suppliers WHERE lead_time_days < 0
    UNION ALL SELECT 4, 'suppliers', 'not_negative', 'quality_score', count(*)
    FROM suppliers WHERE quality_score < 0
    UNION ALL SELECT 5, 'purchase_orders', 'not_negative', 'qty_ordered', count(*)
    FROM purchase_orders WHERE qty_ordered < 0
    UNION ALL SELECT 6, 'purchase_orders', 'not_negative', 'unit_price', count(*)
    FROM purchase_orders WHERE unit_price < 0
    UNION ALL SELECT 7, 'shipments', 'not_negative', 'qty_delivered', count(*)
    FROM shipments WHERE qty_delivered < 0
    UNION ALL SELECT 8, 'purchase_orders', 'known_supplier', 'supplier_id', count(*)
    FROM (SELECT DISTINCT supplier_id FROM purchase_orders) ANTI JOIN suppliers USING (supplier_id)
)
SELECT *, violations = 0 AS passed FROM rules
