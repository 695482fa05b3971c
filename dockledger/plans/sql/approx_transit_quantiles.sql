SELECT coalesce(supplier_id::VARCHAR, 'All') AS supplier_id, count(*) AS deliveries,
       list(days ORDER BY days)[ceil(count(*) * 0.5)::INT] AS p50,
       list(days ORDER BY days)[ceil(count(*) * 0.9)::INT] AS p90,
       list(days ORDER BY days)[ceil(count(*) * 0.99)::INT] AS p99
FROM (SELECT supplier_id, (delivered_date - shipped_date)::INT AS days FROM shipments) trips
WHERE trips.supplier_id IS NOT NULL AND days >= 0
GROUP BY ROLLUP (trips.supplier_id)
HAVING count(*) > 0
