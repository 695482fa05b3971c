SELECT * EXCLUDE (defect_rate, fill_rate),
       (count(*) OVER ahead >= 3 AND round(avg(on_time) OVER ahead, 9) < 0.8)::INT AS target_late,
       defect_rate, fill_rate,
       avg(on_time) OVER recent AS roll_on_time_7,
       avg(defect_rate) OVER recent AS roll_defect_7,
       avg(fill_rate) OVER recent AS roll_fill_7
FROM (
    SELECT *,
           if(qty_delivered = 0, 0, defect_units / qty_delivered) AS defect_rate,
           if(qty_ordered = 0, 0, qty_delivered / qty_ordered) AS fill_rate
    FROM $supplier_daily_activity
)
WINDOW ahead AS (PARTITION BY supplier_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING),
       recent AS (PARTITION BY supplier_id ORDER BY date ROWS 6 PRECEDING)
