SELECT sku, strftime(date, '%Y-%m') AS year_month, count(*)::INT AS days_counted,
       avg(on_hand) AS mean_on_hand, (count(*) FILTER (on_hand <= 0))::INT AS stockout_days,
       max(backorder) AS peak_backorder,
       last(on_hand ORDER BY date) FILTER (on_hand IS NOT NULL) AS closing_on_hand
FROM (
    SELECT * FROM inventory
    WHERE sku IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sku, date ORDER BY loaded_at DESC, on_hand DESC, backorder DESC
    ) = 1
)
GROUP BY ALL
