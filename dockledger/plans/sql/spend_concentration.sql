WITH ranked AS (
    SELECT *, row_number() OVER by_spend AS rank_no, sum(spend) OVER by_spend AS reached,
           sum(spend) OVER (PARTITION BY year) AS whole
    FROM (
        SELECT year(order_date)::INT AS year, supplier_id, sum(order_value) AS spend
        FROM $valued_orders
        WHERE order_date IS NOT NULL AND supplier_id IS NOT NULL
        GROUP BY ALL
        HAVING spend > 0
    )
    WINDOW by_spend AS (PARTITION BY year ORDER BY spend DESC, supplier_id)
)
SELECT year, supplier_id, spend::DOUBLE AS spend, rank_no, reached / whole AS cumulative_share,
       CASE WHEN reached - ranked.spend < whole * 0.8 THEN 'A'
            WHEN reached - ranked.spend < whole * 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
