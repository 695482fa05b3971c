SELECT sku, date, on_hand, backorder, on_hand <= 0 AS out_of_stock
FROM inventory
WHERE sku IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sku ORDER BY date DESC, loaded_at DESC, on_hand DESC, backorder DESC
) = 1
