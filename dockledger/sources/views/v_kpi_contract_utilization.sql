-- Deriving the join key afresh, with explode, lets Spark split a contract with very many rows.
WITH cited AS (
    SELECT explode(array(id)) AS contract_id, spend
    FROM (SELECT contract_id AS id, sum(order_value) AS spend FROM $schema.fact_order GROUP BY ALL)
)
SELECT contract_id, supplier_id, supplier_name, committed_value, coalesce(spend, 0) AS actual_spend,
       try_divide(double(actual_spend), double(committed_value)) AS utilization_ratio
FROM $schema.dim_contract
LEFT JOIN cited USING (contract_id)
JOIN $schema.dim_supplier USING (supplier_id)
