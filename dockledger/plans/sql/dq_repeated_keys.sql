WITH distinct_rows(table_name, key_text, copies) AS (
    SELECT 'suppliers', supplier_id::VARCHAR, copies
    FROM (SELECT * EXCLUDE (loaded_at), count(*) AS copies FROM suppliers GROUP BY ALL)
    UNION ALL SELECT 'contracts', contract_id::VARCHAR, copies
    FROM (SELECT * EXCLUDE (loaded_at), count(*) AS copies FROM contracts GROUP BY ALL)
    UNION ALL SELECT 'purchase_orders', order_id::VARCHAR, copies
    FROM (SELECT * EXCLUDE (loaded_at), count(*) AS copies FROM purchase_orders GROUP BY ALL)
    UNION ALL SELECT 'shipments', shipment_id, copies
    FROM (SELECT * EXCLUDE (loaded_at), count(*) AS copies FROM shipments GROUP BY ALL)
    UNION ALL SELECT 'inventory', date || '|' || sku, copies
    FROM (SELECT * EXCLUDE (loaded_at), count(*) AS copies FROM inventory GROUP BY ALL)
)
SELECT table_name, key_text, sum(copies)::BIGINT AS row_count, count(*) AS versions
FROM distinct_rows
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
