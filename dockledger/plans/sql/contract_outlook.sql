WITH latest AS (
    SELECT *,
           (SELECT max(order_date) FROM purchase_orders WHERE order_date <= loaded_at) AS today
    FROM contracts
    WHERE contract_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY contract_id
        ORDER BY loaded_at DESC, committed_value DESC, end_date DESC, start_date DESC,
                 supplier_id DESC
    ) = 1
),
running AS (
    SELECT *,
           (SELECT coalesce(sum(order_value), 0)::DOUBLE FROM $valued_orders placed
            WHERE placed.contract_id = latest.contract_id
              AND order_date BETWEEN start_date AND today) AS spend
    FROM latest
    WHERE today BETWEEN start_date AND end_date
)
SELECT contract_id, supplier_id, end_date, (end_date - today)::INT AS days_left,
       committed_value::DOUBLE AS committed_value, spend AS spend_to_date,
       spend * (end_date - start_date + 1) / (today - start_date + 1) AS projected_spend,
       if(committed_value > 0, projected_spend / committed_value, NULL) AS projected_utilization
FROM running
