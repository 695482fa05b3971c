SELECT supplier_id, strftime(order_date, '%Y-%m') AS year_month,
       CASE WHEN contract_id IS NULL THEN 'no_contract'
            WHEN known.contract_id IS NULL THEN 'unknown_contract'
            WHEN order_date < first_start THEN 'not_started'
            WHEN order_date > last_end THEN 'expired'
            ELSE 'other' END AS reason,
       count(*) AS order_rows, coalesce(sum(order_value), 0)::DOUBLE AS leaked_spend
FROM $leaking_orders
LEFT JOIN (
    SELECT contract_id, min(start_date) AS first_start, max(end_date) AS last_end
    FROM contracts
    GROUP BY ALL
) known USING (contract_id)
GROUP BY ALL
