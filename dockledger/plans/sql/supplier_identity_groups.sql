WITH RECURSIVE named AS (
    SELECT DISTINCT supplier_id,
           translate(regexp_replace(trim(supplier_name, ' '), ' +', ' ', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM suppliers
    WHERE supplier_id IS NOT NULL
),
reachable(supplier_id, other_id) AS (
    SELECT supplier_id, supplier_id FROM named
    UNION
    SELECT reachable.supplier_id, far.supplier_id
    FROM reachable
    JOIN named near ON near.supplier_id = other_id AND near.name <> ''
    JOIN named far ON far.name = near.name
)
SELECT supplier_id, group_id, count(*) OVER company AS group_size,
       coalesce(sum(spend) OVER company, 0)::DOUBLE AS group_spend
FROM (SELECT supplier_id, min(other_id) AS group_id FROM reachable GROUP BY ALL)
LEFT JOIN (SELECT supplier_id, sum(order_value) AS spend FROM $valued_orders GROUP BY ALL)
    USING (supplier_id)
WINDOW company AS (PARTITION BY group_id)
