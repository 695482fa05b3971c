WITH months AS (
    SELECT contract_id, year_month, spend,
           if(committed_value > 0, committed_value, NULL) AS commitment,
           sum(spend) OVER (PARTITION BY contract_id ORDER BY year_month) AS so_far
    FROM (
        SELECT contract_id, strftime(order_date, '%Y-%m') AS year_month,
               coalesce(sum(order_value), 0) AS spend
        FROM $valued_orders
        WHERE order_date IS NOT NULL
        GROUP BY ALL
    )
    JOIN $contract_commitments USING (contract_id)
)
SELECT contract_id, year_month, spend::DOUBLE AS month_spend, so_far::DOUBLE AS cumulative_spend,
       so_far / commitment AS utilization_ratio,
       coalesce(so_far >= commitment, false) AND row_number() OVER (
           PARTITION BY contract_id, so_far >= commitment ORDER BY year_month
       ) = 1 AS first_exhausted
FROM months
