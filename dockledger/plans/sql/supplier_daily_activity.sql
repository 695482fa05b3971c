SELECT * REPLACE (order_value::DOUBLE AS order_value) FROM $supplier_day_totals
