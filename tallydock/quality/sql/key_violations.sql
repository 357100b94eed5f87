WITH keyed AS (
    SELECT 'stg_dim_customers' AS table_name,
        CASE WHEN regexp_full_match(customer_id, ' *\d{1,18} *') THEN TRY_CAST(customer_id AS BIGINT)::VARCHAR
            ELSE trim(customer_id, ' ') END AS key_value,
        [customer_name, city, currency] AS version
    FROM stg_dim_customers
    UNION ALL
    SELECT 'stg_dim_products', trim(product_id, ' '), [product_name, category, price_inr, price_usd]
    FROM stg_dim_products
    UNION ALL
    SELECT 'stg_dim_targets_orders', trim(customer_id, ' '), [ontime_target_pct, infull_target_pct, otif_target_pct]
    FROM stg_dim_targets_orders
    UNION ALL
    SELECT 'stg_fact_aggregate', order_id, [customer_id, order_placement_date, on_time, in_full, otif]
    FROM stg_fact_aggregate
)
SELECT table_name, key_value, count(*) AS n_rows, count(DISTINCT version) AS n_versions
FROM keyed
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
