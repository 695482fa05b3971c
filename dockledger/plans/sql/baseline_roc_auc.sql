-- The rank-sum form of the area under the curve, with tied scores sharing their mean rank.
SELECT split, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(mean_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS roc_auc
FROM (
    SELECT split, label, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM $labelled_features
    WINDOW by_score AS (PARTITION BY split ORDER BY round(1 - roll_on_time_7, 9))
)
GROUP BY split
