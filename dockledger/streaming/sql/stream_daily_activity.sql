SELECT * FROM $supplier_daily_activity
