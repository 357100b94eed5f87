WITH missed AS (
    SELECT *, lag(month) OVER history IS DISTINCT FROM month - INTERVAL 1 MONTH AS starts_streak
    FROM standings
    WHERE month IS NOT NULL AND NOT meet_otif
    WINDOW history AS (PARTITION BY customer_id ORDER BY month)
), streaks AS (
    SELECT customer_id, min(month) AS first_month, max(month) AS last_month, count(*)::INTEGER AS n_months,
        sum(total_order_lines)::BIGINT AS n, sum(n_otif) AS hits
    FROM (SELECT *, sum(starts_streak::INTEGER) OVER (PARTITION BY customer_id ORDER BY month) AS streak FROM missed)
    GROUP BY customer_id, streak
)
SELECT customer_id, first_month, last_month, n_months, n AS total_order_lines,
    CAST((20000 * hits + n) // (2 * n) * 0.0001 AS DECIMAL(10,4)) AS otif_pct,
    last_month = (SELECT max(month) FROM clean_lines) AS still_open
FROM streaks
WHERE n_months >= 3
