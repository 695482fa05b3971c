SELECT strftime(order_date, '%Y-%m') AS year_month,
       count(*) FILTER (loaded_at < '2025-12-01') AS rows_before,
       count(*) AS rows_after,
       coalesce(sum(qty_ordered * unit_price::DECIMAL(38, 2)), 0)::DOUBLE AS order_value,
       rows_after > rows_before AS touched
FROM purchase_orders
GROUP BY 1
