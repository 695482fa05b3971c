SELECT contract_id, commitment::DOUBLE AS committed_value, sum(order_value)::DOUBLE AS actual_spend,
       (sum(order_value) - commitment)::DOUBLE AS overrun, count(*) AS order_rows
FROM $valued_orders
JOIN $contract_commitments promised(contract_id, commitment) USING (contract_id)
GROUP BY contract_id, commitment
HAVING commitment > 0 AND sum(order_value) > commitment
