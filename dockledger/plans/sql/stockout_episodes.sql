WITH counts AS (
    SELECT * FROM inventory
    WHERE sku IS NOT NULL AND date IS NOT NULL AND on_hand IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sku, date ORDER BY loaded_at DESC, on_hand DESC, backorder DESC
    ) = 1
)
SELECT sku, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS days_counted,
       max(backorder) AS peak_backorder, recovered_date
FROM (
    SELECT *, (SELECT min(date) FROM counts later
               WHERE later.sku = short.sku AND later.date > short.date AND later.on_hand > 0)
                  AS recovered_date
    FROM counts short
    WHERE on_hand <= 0
)
GROUP BY sku, recovered_date
