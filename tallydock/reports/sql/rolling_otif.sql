SELECT customer_id, order_placement_date, day_lines, n AS lines_30d,
    CAST((20000 * n_on_time + n) // (2 * n) * 0.0001 AS DECIMAL(10,4)) AS on_time_pct_30d,
    CAST((20000 * n_in_full + n) // (2 * n) * 0.0001 AS DECIMAL(10,4)) AS in_full_pct_30d,
    CAST((20000 * n_otif + n) // (2 * n) * 0.0001 AS DECIMAL(10,4)) AS otif_pct_30d
FROM (
    SELECT DISTINCT customer_id, order_placement_date,
        count(*) OVER (PARTITION BY customer_id, order_placement_date) AS day_lines,
        count(*) OVER recent AS n,
        count(nullif(on_time, false)) OVER recent AS n_on_time,
        count(nullif(in_full, false)) OVER recent AS n_in_full,
        count(nullif(otif, false)) OVER recent AS n_otif
    FROM clean_lines
    WHERE order_placement_date IS NOT NULL
    WINDOW recent AS (PARTITION BY customer_id ORDER BY order_placement_date RANGE INTERVAL 29 DAYS PRECEDING)
)
