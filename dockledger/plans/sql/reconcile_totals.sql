WITH placed AS $valued_orders,
activity AS $supplier_day_totals,
sums(measure_name, output_name, in_facts, in_output) AS (
    SELECT 'spend', 'kpi_spend_leakage',
           (SELECT sum(order_value) FROM placed), (SELECT sum(order_value) FROM $orders_by_term)
    UNION ALL
    SELECT 'spend', 'kpi_contract_utilization',
           (SELECT sum(order_value) FROM placed WHERE contract_id IS NOT NULL),
           (SELECT sum(actual_spend) FROM $contract_spend)
    UNION ALL
    SELECT 'spend', 'supplier_daily_activity',
           (SELECT sum(order_value) FROM placed), (SELECT sum(order_value) FROM activity)
    UNION ALL
    SELECT 'qty_ordered', 'supplier_daily_activity',
           (SELECT sum(qty_ordered)::BIGINT FROM placed),
           (SELECT sum(qty_ordered)::BIGINT FROM activity)
    UNION ALL
    SELECT 'qty_delivered', 'supplier_daily_activity',
           (SELECT sum(qty_delivered)::BIGINT FROM shipments),
           (SELECT sum(qty_delivered)::BIGINT FROM activity)
)
SELECT measure_name, output_name,
       coalesce(in_facts, 0)::DOUBLE AS fact_total, coalesce(in_output, 0)::DOUBLE AS output_total,
       (coalesce(in_output, 0) - coalesce(in_facts, 0))::DOUBLE AS difference
FROM sums
