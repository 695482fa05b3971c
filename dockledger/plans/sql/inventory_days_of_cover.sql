WITH counts AS (
    SELECT sku, date, on_hand FROM inventory
    WHERE sku IS NOT NULL AND date IS NOT NULL AND on_hand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, date ORDER BY loaded_at DESC, on_hand DESC) = 1
),
usage AS (
    SELECT today.sku, max(today.date) AS last_date, arg_max(today.on_hand, today.date) AS on_hand,
           count(eve.sku)::INT AS usage_days, avg(eve.on_hand - today.on_hand) AS daily_usage
    FROM counts today
    LEFT JOIN counts eve
        ON eve.sku = today.sku AND eve.date = today.date - 1
        AND today.on_hand BETWEEN 1 AND eve.on_hand
    GROUP BY today.sku
)
SELECT *, if(on_hand <= 0, 0, on_hand / nullif(daily_usage, 0)) AS days_of_cover FROM usage
