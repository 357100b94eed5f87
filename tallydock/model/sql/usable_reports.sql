-- The order reports that have an id and no unreadable date, typed.
SELECT order_id, customer_id,
    try_strptime(order_placement_date, '%d-%m-%Y')::DATE AS order_placement_date,
    CASE WHEN lower(COLUMNS('on_time|in_full|otif')) IN ('1', 'true', 't', 'yes', 'y') THEN true
        WHEN lower(COLUMNS('on_time|in_full|otif')) IN ('0', 'false', 'f', 'no', 'n') THEN false END AS "\0",
    loaded_at
FROM stg_fact_aggregate AS staged
WHERE order_id IS NOT NULL
    AND (staged.order_placement_date IS NULL
        OR regexp_full_match(staged.order_placement_date, '\d\d?-\d\d?-[1-9]\d{3}')
        AND try_strptime(staged.order_placement_date, '%d-%m-%Y') IS NOT NULL)
