WITH split_rows AS (
    SELECT *, round(roll_on_time_7, 9) AS punctuality,
           if((rank() OVER (own ORDER BY date) - 1) * 5 <= (count(*) OVER own - 1) * 4,
              'train', 'test') AS split
    FROM $build_feature_store
    WINDOW own AS (PARTITION BY supplier_id)
)
SELECT supplier_id, date, split,
       if(label_fallback, (punctuality < middle)::INT, target_late) AS label, label_fallback
FROM split_rows
JOIN (
    SELECT supplier_id, split,
           count(DISTINCT target_late) = 1 AS label_fallback, median(punctuality) AS middle
    FROM split_rows
    GROUP BY ALL
) USING (supplier_id, split)
