SELECT date, year(date) AS year, month(date) AS month, strftime(date, '%Y-%m') AS year_month
FROM (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS date
    FROM purchase_orders
)
