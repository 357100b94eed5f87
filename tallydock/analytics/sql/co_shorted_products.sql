WITH held AS (
    SELECT order_id, trim(product_id, ' ') AS product, NOT bool_and(in_full) AS short FROM clean_lines GROUP BY ALL
)
SELECT a.product AS product_a, b.product AS product_b,
    count(*) AS orders_together,
    count(*) FILTER (a.short) AS a_short,
    count(*) FILTER (b.short) AS b_short,
    count(*) FILTER (a.short AND b.short) AS both_short,
    both_short * orders_together / (a_short * b_short) AS lift
FROM held AS a
JOIN held AS b ON a.order_id = b.order_id AND a.product < b.product
GROUP BY a.product, b.product
HAVING both_short >= 2
