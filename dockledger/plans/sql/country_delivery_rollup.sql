SELECT coalesce(code, 'All') AS country, coalesce(month, 'All') AS year_month,
       count(*) AS deliveries, avg(is_on_time::INT) AS on_time_rate,
       coalesce(sum(qty_delivered), 0)::BIGINT AS qty_delivered,
       coalesce(sum(defect_units), 0)::BIGINT AS defect_units
FROM (
    SELECT *, strftime(delivered_date, '%Y-%m') AS month,
           coalesce(translate(nullif(trim(country, ' '), ''),
                              'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                    'unknown') AS code
    FROM $judged_shipments
    WHERE delivered_date IS NOT NULL
)
GROUP BY CUBE (code, month)
