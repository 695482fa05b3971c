SELECT *, (count(*) OVER baseline)::INT AS baseline_days,
       avg(defect_rate) OVER baseline AS baseline_mean,
       stddev_samp(defect_rate) OVER baseline AS baseline_sd
FROM (
    SELECT supplier_id, delivered_date AS date,
           sum(defect_units) / sum(qty_delivered) AS defect_rate
    FROM shipments
    WHERE supplier_id IS NOT NULL AND delivered_date IS NOT NULL
      AND defect_units IS NOT NULL AND qty_delivered > 0
    GROUP BY ALL
)
WINDOW baseline AS (
    PARTITION BY supplier_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
)
QUALIFY baseline_days >= 10 AND round(defect_rate - baseline_mean - 3 * baseline_sd, 9) > 0
