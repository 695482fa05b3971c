WITH filled AS (
    SELECT 'suppliers' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (loaded_at)))
    FROM (
        SELECT * REPLACE (if(isnan(quality_score), NULL, quality_score) AS quality_score)
        FROM suppliers
    )
    UNION ALL BY NAME
    SELECT 'contracts' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (loaded_at)))
    FROM contracts
    UNION ALL BY NAME
    SELECT 'purchase_orders' AS table_name, count(*) AS row_count,
           count(COLUMNS(* EXCLUDE (loaded_at)))
    FROM purchase_orders
    UNION ALL BY NAME
    SELECT 'shipments' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (loaded_at)))
    FROM shipments
    UNION ALL BY NAME
    SELECT 'inventory' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (loaded_at)))
    FROM inventory
)
SELECT table_name, column_name, row_count, row_count - present AS null_count,
       null_count / nullif(row_count, 0) AS null_share
FROM (
    UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present
)
