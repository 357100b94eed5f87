WITH pairs AS (
    SELECT trim(customer_id, ' ') AS customer_id, p.product_id,
        round(sum((order_qty - delivery_qty)::DECIMAL(20,4) * price_usd), 4)::DECIMAL(28,4) AS short_value_usd
    FROM clean_lines AS l
    JOIN products AS p ON p.product_id = trim(l.product_id, ' ')
    WHERE NOT in_full AND customer_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT customer_id, product_id, short_value_usd, row_position,
    running::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN running - short_value_usd < total * 0.8 THEN 'A'
        WHEN running - short_value_usd < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS row_position,
        sum(short_value_usd) OVER ranking AS running,
        sum(short_value_usd) OVER () AS total
    FROM pairs
    WHERE short_value_usd > 0
    WINDOW ranking AS (ORDER BY short_value_usd DESC, customer_id, product_id)
)
