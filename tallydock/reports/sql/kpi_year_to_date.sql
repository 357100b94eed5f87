WITH stretches AS (
    SELECT k.month, k.customer_id, year(k.month) - year(l.month) AS years_back,
        count(*) AS n,
        count(DISTINCT order_id) AS n_orders,
        CAST((20000 * count(*) FILTER (otif) + n) // (2 * n) * 0.0001 AS DECIMAL(10,4)) AS otif_rate,
        (sum(order_qty) * 10000)::HUGEINT AS wanted,
        (sum(delivery_qty) * 10000)::HUGEINT AS got
    FROM (SELECT DISTINCT month, customer_id FROM clean_lines) AS k
    JOIN clean_lines AS l ON l.customer_id IS NOT DISTINCT FROM k.customer_id AND month(l.month) <= month(k.month)
    GROUP BY k.month, k.customer_id, years_back
)
SELECT ytd.month, ytd.customer_id, ytd.n AS ytd_lines, ytd.n_orders AS ytd_orders, ytd.otif_rate AS ytd_otif_pct,
    TRY_CAST((20000 * ytd.got + sign(ytd.got) * abs(ytd.wanted)) // nullif(2 * ytd.wanted, 0) * 0.0001
        AS DECIMAL(10,4)) AS ytd_volume_fill,
    past.otif_rate AS prior_ytd_otif_pct
FROM stretches AS ytd
LEFT JOIN stretches AS past
    ON past.month = ytd.month AND past.customer_id IS NOT DISTINCT FROM ytd.customer_id AND past.years_back = 1
WHERE ytd.years_back = 0
