SELECT * REPLACE (unit_price::DOUBLE AS unit_price, order_value::DOUBLE AS order_value)
FROM $valued_orders
