-- A contract's rows become back-to-back periods, so a day's spend meets exactly one row, which says
-- how many of the contract's versions cover that day.
WITH steps AS (
    SELECT contract_id AS id, from_day, sum(change) AS change, count_if(change = 0) AS terms
    FROM $schema.dim_contract
    LATERAL VIEW stack(3, date(NULL), 0, start_date, 1, date_add(end_date, 1), -1) step
        AS from_day, change
    WHERE change = 0 OR start_date <= end_date
    GROUP BY contract_id, from_day
),
periods AS (
    SELECT id, from_day, lead(from_day) OVER in_order AS until_day,
           sum(change) OVER in_order AS covering, sum(terms) OVER in_order AS terms
    FROM steps
    WINDOW in_order AS (PARTITION BY id ORDER BY from_day)
),
daily AS (
    SELECT contract_id, order_date, sum(order_value) AS spend FROM $schema.fact_order GROUP BY ALL
),
weighted AS (
    SELECT trunc(order_date, 'month') AS month, spend, coalesce(covering, 0) AS inside,
           coalesce(terms - covering, 1) AS outside
    FROM daily
    LEFT JOIN (SELECT explode(array(id)) AS cited_id, * FROM periods)
        ON contract_id = cited_id
        AND (from_day IS NULL OR order_date >= from_day)
        AND (order_date >= until_day) IS NOT TRUE
),
monthly AS (
    SELECT date_format(month, 'yyyy-MM') AS year_month,
           sum(coalesce(spend * inside, if(outside > 0, 0, NULL))) AS spend_in_contract,
           sum(coalesce(spend * outside, if(inside > 0, 0, NULL))) AS spend_outside_contract,
           sum(spend * (inside + outside)) AS total_spend
    FROM weighted
    GROUP BY month
)
SELECT *, try_divide(double(spend_outside_contract), double(total_spend)) AS leakage_rate
FROM monthly
