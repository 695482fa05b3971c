WITH scored AS (
    SELECT label, (round(1 - roll_on_time_7, 9) >= 0.5)::INT AS prediction
    FROM $labelled_features
    WHERE split = 'test'
),
classes AS (
    SELECT class::VARCHAR AS scope,
           (SELECT count(*) FROM scored WHERE label = class) AS support,
           coalesce((SELECT avg((label = prediction)::INT) FROM scored WHERE prediction = class), 0)
               AS "precision",
           coalesce((SELECT avg((label = prediction)::INT) FROM scored WHERE label = class), 0)
               AS recall
    FROM (VALUES (0), (1)) labels(class)
),
measured AS (
    SELECT *, coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           coalesce(support / nullif(sum(support) OVER (), 0), 0) AS share
    FROM classes
)
SELECT *, coalesce((SELECT avg((label = prediction)::INT) FROM scored), 0) AS accuracy
FROM (
    SELECT * EXCLUDE (share) FROM measured
    UNION ALL
    SELECT 'macro', sum(support)::BIGINT, avg("precision"), avg(recall), avg(f1) FROM measured
    UNION ALL
    SELECT 'weighted', sum(support)::BIGINT,
           sum("precision" * share), sum(recall * share), sum(f1 * share)
    FROM measured
)
