WITH transits AS MATERIALIZED (
    SELECT shipment_id, supplier_id, as_of, shipped_date, lead_time_days,
           coalesce(delivered_date <= as_of, false) AS arrived,
           (if(arrived, delivered_date, as_of) - shipped_date)::INT AS days
    FROM (
        SELECT *, (SELECT max(shipped_date) FROM shipments WHERE shipped_date <= loaded_at) AS as_of
        FROM $upsert_shipments
    )
    JOIN (SELECT supplier_id, max(lead_time_days) AS lead_time_days FROM suppliers GROUP BY ALL)
        USING (supplier_id)
    WHERE shipped_date <= as_of AND lead_time_days IS NOT NULL
      AND (delivered_date < shipped_date) IS NOT TRUE
),
curve AS MATERIALIZED (
    SELECT supplier_id, days, product(1 - arrivals / at_risk) OVER so_far AS surviving
    FROM (
        SELECT supplier_id, days, arrivals,
               (SELECT count(*) FROM transits other
                WHERE other.supplier_id = seen.supplier_id AND other.days >= seen.days) AS at_risk
        FROM (
            SELECT supplier_id, days, count(*) AS arrivals FROM transits WHERE arrived GROUP BY ALL
        ) seen
    )
    WINDOW so_far AS (PARTITION BY supplier_id ORDER BY days)
),
under_way AS (
    SELECT transits.*, coalesce(min(surviving) FILTER (curve.days <= transits.days), 1) AS at_age,
           coalesce(min(surviving) FILTER (curve.days <= lead_time_days), 1) AS at_deadline
    FROM transits LEFT JOIN curve USING (supplier_id)
    WHERE NOT arrived
    GROUP BY ALL
)
SELECT shipment_id, supplier_id, as_of, days AS age_days, lead_time_days,
       if(days >= lead_time_days, 1, at_deadline / at_age) AS late_probability,
       shipped_date + (
           SELECT min(curve.days) FROM curve
           WHERE curve.supplier_id = under_way.supplier_id AND round(surviving / at_age, 9) <= 0.5
       ) AS expected_date
FROM under_way
