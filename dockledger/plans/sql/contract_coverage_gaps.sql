WITH covered AS (
    SELECT DISTINCT supplier_id, start_date, end_date
    FROM contracts
    WHERE supplier_id IS NOT NULL AND start_date <= end_date
),
gaps AS (
    SELECT supplier_id, ended.end_date + 1 AS gap_start, min(later.start_date) - 1 AS gap_end
    FROM covered ended
    JOIN covered later USING (supplier_id)
    WHERE later.end_date > ended.end_date
    GROUP BY 1, 2
    HAVING gap_start <= gap_end
)
SELECT gaps.*, (gap_end - gap_start + 1)::INT AS gap_days,
       count(order_date) AS order_rows, coalesce(sum(order_value), 0)::DOUBLE AS spend
FROM gaps
LEFT JOIN $valued_orders placed
  ON placed.supplier_id = gaps.supplier_id AND order_date BETWEEN gap_start AND gap_end
GROUP BY ALL
