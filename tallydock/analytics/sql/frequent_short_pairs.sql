SELECT row_number() OVER (ORDER BY count(*) DESC, customer_id, product_id)::INTEGER AS row_position,
    customer_id, product_id,
    count(*) AS approx_short_lines,
    sum(count(*)) OVER ()::BIGINT AS total_short_lines
FROM (SELECT trim(COLUMNS('customer_id|product_id'), ' ') FROM clean_lines WHERE NOT in_full)
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY customer_id, product_id
QUALIFY row_position <= 50
