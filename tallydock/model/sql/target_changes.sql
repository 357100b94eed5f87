-- The usable target changes, numbered per customer from the oldest.
SELECT *,
    row_number() OVER (
        PARTITION BY customer_id
        ORDER BY loaded_at, ontime_target NULLS FIRST, infull_target NULLS FIRST, otif_target NULLS FIRST
    ) AS change_number
FROM (
    SELECT TRY_CAST(customer_id AS BIGINT)::VARCHAR AS customer_id,
        CAST(TRY_CAST(COLUMNS('(.*)_pct') AS DECIMAL(16,4)) * 0.01 AS DECIMAL(18,6)) AS "\1",
        loaded_at
    FROM stg_target_changes AS staged
    WHERE regexp_full_match(staged.customer_id, ' *\d{1,18} *')
        AND regexp_full_match(COLUMNS('_pct'), ' *[+-]?\d{1,9}(\.\d{1,4})? *') IS NOT FALSE
)
