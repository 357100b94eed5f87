-- The true counts that the sketches estimate.
SELECT trim(product_id, ' ') AS product_id, period, date_trunc(period, month)::DATE AS period_start,
    count(*) AS total_order_lines,
    count(DISTINCT order_id) AS n_orders,
    count(DISTINCT customer_id) AS n_customers
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS period FROM clean_lines)
WHERE month IS NOT NULL AND product_id IS NOT NULL
GROUP BY 1, 2, 3
