WITH reports AS (
    SELECT * FROM suppliers
    WHERE supplier_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY supplier_id, loaded_at
        ORDER BY lead_time_days DESC, quality_score DESC, supplier_name DESC, country DESC
    ) = 1
),
changes AS (
    SELECT * FROM reports
    WINDOW received AS (PARTITION BY supplier_id ORDER BY loaded_at)
    QUALIFY row_number() OVER received = 1
         OR supplier_name IS DISTINCT FROM lag(supplier_name) OVER received
         OR country IS DISTINCT FROM lag(country) OVER received
         OR lead_time_days IS DISTINCT FROM lag(lead_time_days) OVER received
         OR quality_score IS DISTINCT FROM lag(quality_score) OVER received
)
SELECT supplier_id, (row_number() OVER received)::INT AS version_no,
       supplier_name, country, lead_time_days, quality_score,
       loaded_at AS valid_from, lead(loaded_at) OVER received AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW received AS (PARTITION BY supplier_id ORDER BY loaded_at)
