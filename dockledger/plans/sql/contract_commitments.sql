SELECT contract_id, committed_value
FROM contracts
QUALIFY row_number() OVER (
    PARTITION BY contract_id ORDER BY loaded_at DESC, committed_value DESC
) = 1
