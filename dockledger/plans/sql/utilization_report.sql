SELECT * EXCLUDE (utilization_ratio),
       printf('%.1f%%', round_even(round(utilization_ratio * 1000, 8), 0) / 10 + 0.0)
           AS utilization_pct
FROM $kpi_contract_utilization
ORDER BY contract_id NULLS LAST
