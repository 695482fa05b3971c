WITH months AS (
    SELECT (year_month || '-01')::DATE AS month, leakage_rate,
           unnest(
               (SELECT list(DISTINCT struct_pack(smoothing_months, clip_rates))
                FROM $filter_settings),
               recursive := true
           )
    FROM $kpi_spend_leakage
    WHERE year_month IS NOT NULL
)
SELECT smoothing_months, clip_rates, month,
       if(clip_rates AND leakage_rate NOT NULL, least(greatest(leakage_rate, 0), 1), leakage_rate)
           AS rate,
       avg(rate) OVER (
           PARTITION BY smoothing_months, clip_rates ORDER BY month
           ROWS BETWEEN smoothing_months - 1 PRECEDING AND CURRENT ROW
       ) AS smooth
FROM months
