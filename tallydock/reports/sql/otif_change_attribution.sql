WITH months AS (
    SELECT month, count(*) AS n, count(*) FILTER (otif) / count(*) AS otif_rate FROM clean_lines GROUP BY month
), compared AS (
    SELECT cur.month, k.customer_id, prev.otif_rate AS overall,
        coalesce(sum(total_order_lines) FILTER (k.month = cur.month), 0)::BIGINT AS lines_now,
        coalesce(sum(total_order_lines) FILTER (k.month = prev.month), 0)::BIGINT AS lines_before,
        lines_now / cur.n AS w1,
        lines_before / prev.n AS w0,
        max(n_otif / total_order_lines) FILTER (k.month = cur.month) AS r1,
        coalesce(max(n_otif / total_order_lines) FILTER (k.month = prev.month), prev.otif_rate) AS r0
    FROM months AS cur
    JOIN months AS prev ON prev.month = cur.month - INTERVAL 1 MONTH
    JOIN monthly_kpis AS k ON k.month BETWEEN prev.month AND cur.month
    GROUP BY cur.month, cur.n, prev.n, prev.otif_rate, k.customer_id
)
SELECT month, customer_id, lines_now, lines_before,
    coalesce(w1 * (r1 - r0), 0) AS rate_effect,
    CASE WHEN w1 = w0 OR r0 = overall THEN 0 ELSE (w1 - w0) * (r0 - overall) END AS mix_effect
FROM compared
