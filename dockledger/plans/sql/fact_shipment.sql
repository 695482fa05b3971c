SELECT * EXCLUDE (loaded_at) FROM shipments
