-- The hosted lines with their placement month, and flags that are true only for 't'.
SELECT * EXCLUDE (in_full_flag, on_time_flag, otif_flag),
    COLUMNS('(.*)_flag') IS NOT DISTINCT FROM 't' AS "\1",
    date_trunc('month', order_placement_date)::DATE AS month
FROM hosted_order_line
