SELECT * EXCLUDE (loaded_at) FROM inventory
