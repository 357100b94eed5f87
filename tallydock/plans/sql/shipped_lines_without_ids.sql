SELECT * EXCLUDE (order_line_id, in_full_flag, on_time_flag, otif_flag),
    COLUMNS('(.*)_flag') IS NOT DISTINCT FROM 't' AS "\1", false AS appended
FROM hosted_order_line
UNION ALL BY NAME
SELECT * EXCLUDE (loaded_at, month), true AS appended FROM clean_lines
