SELECT * REPLACE (committed_value::DOUBLE AS committed_value, actual_spend::DOUBLE AS actual_spend),
       actual_spend / nullif(committed_value, 0) AS utilization_ratio
FROM $contract_spend
