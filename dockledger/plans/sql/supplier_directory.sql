SELECT supplier_id, supplier_name, supplier_id || ' — ' || supplier_name AS label
FROM $dim_supplier
ORDER BY supplier_id NULLS LAST
