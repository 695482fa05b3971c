SELECT supplier_id, delivered_date, delivered_date - shipped_date - allowed_days AS days_late
FROM shipments
JOIN (SELECT supplier_id, max(lead_time_days) AS allowed_days FROM suppliers GROUP BY ALL)
    USING (supplier_id)
WHERE days_late IS NOT NULL
