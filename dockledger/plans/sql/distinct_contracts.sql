SELECT DISTINCT * EXCLUDE (loaded_at) FROM contracts
