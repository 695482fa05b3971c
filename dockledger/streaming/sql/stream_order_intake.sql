SELECT * REPLACE (unit_price::DOUBLE AS unit_price),
       CASE WHEN qty_ordered < 0 THEN 'negative_qty_ordered'
            WHEN unit_price < 0 THEN 'negative_unit_price'
            WHEN supplier_id IN (SELECT supplier_id FROM suppliers) THEN 'accepted'
            ELSE 'unknown_supplier' END AS outcome
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM purchase_orders)
