SELECT l.product_id, p.product_id AS dim_product_id,
    CASE WHEN l.product_id = p.product_id THEN 'exact' WHEN p.product_id IS NOT NULL THEN 'trimmed' ELSE 'unknown' END
        AS match_kind,
    count(*) AS n_lines
FROM hosted_lines AS l
LEFT JOIN products AS p ON p.product_id = trim(l.product_id, ' ')
GROUP BY ALL
UNION ALL
SELECT p.product_id, p.product_id, 'unused', 0
FROM products AS p
ANTI JOIN hosted_lines AS l ON p.product_id = trim(l.product_id, ' ')
