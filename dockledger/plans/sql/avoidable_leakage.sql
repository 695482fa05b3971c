WITH leaks AS (SELECT *, row_number() OVER () AS leak_no FROM $leaking_orders)
SELECT order_id, leaks.supplier_id, order_date, leaks.contract_id AS cited_contract_id,
       order_value::DOUBLE AS order_value,
       count(DISTINCT term.contract_id) AS active_contracts,
       first(term.contract_id ORDER BY end_date DESC, term.contract_id DESC)
           AS suggested_contract_id
FROM leaks
JOIN contracts term
  ON term.supplier_id = leaks.supplier_id AND order_date BETWEEN start_date AND end_date
WHERE term.contract_id IS NOT NULL
GROUP BY leak_no, 1, 2, 3, 4, 5
