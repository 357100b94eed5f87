-- The staged products that are neither dropped nor rejected, trimmed and typed.
SELECT product_id, product_name, category, TRY_CAST(COLUMNS('^price_') AS DECIMAL(18,4))
FROM (SELECT trim(COLUMNS(*), ' ') FROM stg_dim_products)
WHERE product_id IS NOT NULL
    AND (length(product_name) > 255 OR length(category) > 255) IS NOT TRUE
    AND regexp_full_match(COLUMNS('^price_'), '[+-]?\d{1,9}(\.\d{1,4})?') IS NOT FALSE
