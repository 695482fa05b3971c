SELECT date, order_rows, active_suppliers, exact_spend::DOUBLE AS spend,
       (sum(exact_spend) OVER (ORDER BY date ROWS 6 PRECEDING))::DOUBLE AS spend_7d,
       (sum(exact_spend) OVER (PARTITION BY year_month ORDER BY date))::DOUBLE AS month_to_date
FROM (
    SELECT date, year_month, count(order_date) AS order_rows,
           count(DISTINCT supplier_id) AS active_suppliers,
           coalesce(sum(order_value), 0) AS exact_spend
    FROM $dim_date
    LEFT JOIN $valued_orders ON order_date = date
    GROUP BY ALL
)
