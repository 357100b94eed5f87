-- Every staged line with its unreadable columns and the verdict of the load.
SELECT *,
    concat_ws(',',
        CASE WHEN NOT regexp_full_match(order_placement_date, '\d\d?-\d\d?-[1-9]\d{3}')
            OR order_placement_date <> '' AND try_strptime(order_placement_date, '%d-%m-%Y') IS NULL
            THEN 'order_placement_date' END,
        CASE WHEN NOT regexp_full_match(agreed_delivery_date, '\d\d?-\d\d?-[1-9]\d{3}')
            OR agreed_delivery_date <> '' AND try_strptime(agreed_delivery_date, '%d-%m-%Y') IS NULL
            THEN 'agreed_delivery_date' END,
        CASE WHEN NOT regexp_full_match(actual_delivery_date, '\d\d?-\d\d?-[1-9]\d{3}')
            OR actual_delivery_date <> '' AND try_strptime(actual_delivery_date, '%d-%m-%Y') IS NULL
            THEN 'actual_delivery_date' END,
        CASE WHEN NOT regexp_full_match(order_qty, ' *[+-]?\d{1,9}(\.\d{1,4})? *') THEN 'order_qty' END,
        CASE WHEN NOT regexp_full_match(delivery_qty, ' *[+-]?\d{1,9}(\.\d{1,4})? *') THEN 'delivery_qty' END
    ) AS bad_columns,
    CASE WHEN order_qty IS NULL OR delivery_qty IS NULL OR agreed_delivery_date IS NULL THEN 'dropped'
        WHEN bad_columns <> '' THEN 'rejected' ELSE 'clean' END AS verdict
FROM stg_fact_order_line
