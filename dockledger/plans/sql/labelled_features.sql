WITH features AS $build_feature_store,
split_rows AS (
    SELECT *, round(roll_on_time_7, 9) AS punctuality,
           if((rank() OVER (ORDER BY date) - 1) * 5 <= (count(*) OVER () - 1) * 4, 'train', 'test')
               AS split
    FROM features
)
SELECT *, if(label_fallback, (punctuality < middle)::INT, target_late) AS label
FROM split_rows
JOIN (
    SELECT split, count(DISTINCT target_late) = 1 AS label_fallback, median(punctuality) AS middle
    FROM split_rows
    GROUP BY ALL
) USING (split)
