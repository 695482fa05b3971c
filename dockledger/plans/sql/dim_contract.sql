SELECT * REPLACE (committed_value::DOUBLE AS committed_value) FROM $distinct_contracts
