SELECT *, spend_outside_contract / nullif(total_spend, 0) AS leakage_rate
FROM (
    SELECT strftime(order_date, '%Y-%m') AS year_month,
           sum(if(in_term, order_value, 0))::DOUBLE AS spend_in_contract,
           sum(if(in_term, 0, order_value))::DOUBLE AS spend_outside_contract,
           sum(order_value)::DOUBLE AS total_spend
    FROM $orders_by_term
    GROUP BY ALL
)
