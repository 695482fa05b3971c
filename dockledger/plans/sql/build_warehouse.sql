SELECT 'stg_suppliers' AS object_name, 'view' AS object_kind, count(*) AS row_count,
       NULL::DOUBLE AS control_total
FROM suppliers
UNION ALL SELECT 'stg_contracts', 'view', count(*), NULL FROM contracts
UNION ALL SELECT 'stg_orders', 'view', count(*), NULL FROM purchase_orders
UNION ALL SELECT 'stg_shipments', 'view', count(*), NULL FROM shipments
UNION ALL SELECT 'stg_inventory', 'view', count(*), NULL FROM inventory
UNION ALL SELECT 'dim_supplier', 'table', count(*), NULL FROM $dim_supplier
UNION ALL SELECT 'dim_contract', 'table', count(*), NULL FROM $dim_contract
UNION ALL SELECT 'dim_date', 'table', count(*), NULL FROM $dim_date
UNION ALL SELECT 'fact_order', 'table', count(*), sum(order_value) FROM $valued_orders
UNION ALL SELECT 'fact_shipment', 'table', count(*), sum(qty_delivered) FROM shipments
UNION ALL SELECT 'fact_inventory', 'table', count(*), sum(on_hand) FROM inventory
UNION ALL SELECT 'v_kpi_supplier_ontime', 'view', count(*), sum(on_time_rate) FROM $kpi_on_time_rate
UNION ALL SELECT 'v_kpi_supplier_fillrate', 'view', count(*), sum(fill_rate) FROM $kpi_fill_rate
UNION ALL SELECT 'v_kpi_spend_leakage', 'view', count(*), sum(leakage_rate) FROM $kpi_spend_leakage
UNION ALL SELECT 'v_kpi_contract_utilization', 'view', count(*), sum(utilization_ratio)
          FROM $kpi_contract_utilization
