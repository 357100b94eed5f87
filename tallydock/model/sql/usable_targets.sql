-- The staged targets that are neither dropped nor rejected, as fractions.
SELECT trim(customer_id, ' ') AS customer_id,
    CAST(TRY_CAST(COLUMNS('(.*)_pct') AS DECIMAL(16,4)) * 0.01 AS DECIMAL(18,6)) AS "\1"
FROM stg_dim_targets_orders
WHERE customer_id IS NOT NULL AND regexp_full_match(COLUMNS('_pct'), ' *[+-]?\d{1,9}(\.\d{1,4})? *') IS NOT FALSE
