SELECT * EXCLUDE (loaded_at), qty_ordered * unit_price::DECIMAL(38, 2) AS order_value
FROM purchase_orders
