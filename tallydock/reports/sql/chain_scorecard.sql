WITH outlets AS (
    SELECT customer_name, year(month)::INTEGER AS order_year, c.customer_id AS outlet_id, otif_target,
        count(*) AS n,
        count(*) FILTER (otif) AS hits,
        CAST((20000 * hits + n) // (2 * n) * 0.0001 AS DECIMAL(10,4)) AS outlet_rate
    FROM clean_lines AS l
    JOIN customers AS c ON c.customer_id::VARCHAR = trim(l.customer_id, ' ')
    LEFT JOIN targets AS t ON t.customer_id = trim(l.customer_id, ' ')
    WHERE month IS NOT NULL AND customer_name IS NOT NULL
    GROUP BY customer_name, order_year, outlet_id, otif_target
), chains AS (
    SELECT customer_name, order_year, count(*) AS outlets, sum(n)::BIGINT AS total_order_lines,
        CAST((20000 * sum(hits) + sum(n)) // (2 * sum(n)) * 0.0001 AS DECIMAL(10,4)) AS otif_pct,
        (sum(otif_target * n) * 1000000)::HUGEINT AS aimed,
        sum(n) FILTER (otif_target IS NOT NULL) AS targeted,
        count(*) FILTER (outlet_rate < otif_target) AS outlets_below_target,
        first(outlet_id ORDER BY outlet_rate, outlet_id) AS worst_outlet_id
    FROM outlets
    GROUP BY customer_name, order_year
)
SELECT customer_name, order_year, outlets, total_order_lines, otif_pct,
    CAST((2 * aimed + sign(aimed) * targeted) // (2 * targeted) * 0.000001 AS DECIMAL(18,6)) AS weighted_otif_target,
    outlets_below_target, worst_outlet_id
FROM chains
