WITH late AS (
    SELECT *,
           delivered_date - lag(delivered_date) OVER (
               PARTITION BY supplier_id ORDER BY delivered_date
           ) AS gap
    FROM $shipment_lateness
    WHERE days_late > 0
)
SELECT supplier_id, min(delivered_date) AS first_date, max(delivered_date) AS last_date,
       count(*) AS late_shipments, max(days_late) AS worst_days_late
FROM (
    SELECT *,
           count(*) FILTER (gap > 3) OVER (PARTITION BY supplier_id ORDER BY delivered_date)
               AS burst
    FROM late
)
GROUP BY supplier_id, burst
HAVING count(*) >= 3
