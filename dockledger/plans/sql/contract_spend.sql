SELECT contract_id, supplier_id, supplier_name, committed_value,
       (SELECT coalesce(sum(order_value), 0)
        FROM $valued_orders cited
        WHERE cited.contract_id = term.contract_id) AS actual_spend
FROM $distinct_contracts term
JOIN $dim_supplier USING (supplier_id)
