-- Each order row once per distinct row of the contract it cites, or once if there is none.
SELECT order_date, order_value,
       coalesce(start_date <= order_date AND order_date <= end_date, false) AS in_term
FROM $valued_orders
LEFT JOIN $distinct_contracts USING (contract_id)
