SELECT year_month,
       (row_number() OVER (
           PARTITION BY year_month ORDER BY late_shipments DESC, days_late DESC, supplier_id
       ))::INT AS rank_no,
       supplier_id, late_shipments, days_late
FROM (
    SELECT strftime(delivered_date, '%Y-%m') AS year_month, supplier_id,
           count(*) AS late_shipments, sum(days_late)::BIGINT AS days_late
    FROM $shipment_lateness
    WHERE days_late > 0
    GROUP BY ALL
)
QUALIFY rank_no <= 10
