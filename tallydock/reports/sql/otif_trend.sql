SELECT month, customer_id, otif_pct,
    lag(month) OVER history AS prev_month,
    lag(otif_pct) OVER history AS prev_otif_pct,
    (otif_pct - prev_otif_pct)::DECIMAL(10,4) AS otif_change
FROM monthly_kpis
WHERE month IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY month)
