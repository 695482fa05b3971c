WITH versions AS $supplier_history
SELECT supplier_id, strftime(delivered_date, '%Y-%m') AS year_month, count(*) AS deliveries,
       count(*) FILTER (delivered_date - shipped_date <= held.lead_time_days) / count(*)
           AS rate_then,
       count(*) FILTER (delivered_date - shipped_date <= today.lead_time_days) / count(*)
           AS rate_now
FROM shipments
JOIN versions held USING (supplier_id)
JOIN versions today USING (supplier_id)
WHERE delivered_date IS NOT NULL AND shipped_date IS NOT NULL AND today.is_current
  AND (held.version_no = 1 OR held.valid_from::DATE <= shipped_date)
  AND (held.is_current OR held.valid_to::DATE > shipped_date)
GROUP BY ALL
