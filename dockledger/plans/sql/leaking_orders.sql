SELECT * FROM $valued_orders placed
WHERE NOT EXISTS (
    FROM contracts
    WHERE contracts.contract_id = placed.contract_id AND order_date BETWEEN start_date AND end_date
)
