WITH recorded AS (
    SELECT *,
        CASE WHEN lower(COLUMNS('(.*)_flag')) IN ('1', 'true', 't', 'yes', 'y') THEN true
            WHEN lower(COLUMNS('(.*)_flag')) IN ('0', 'false', 'f', 'no', 'n') THEN false END AS "recorded_\1"
    FROM hosted_order_line
)
SELECT order_line_id,
    coalesce(recorded_in_full, delivery_qty >= order_qty) AS in_full,
    coalesce(recorded_on_time, actual_delivery_date <= agreed_delivery_date) AS on_time,
    coalesce(recorded_otif, in_full AND on_time) AS otif,
    CAST(list_count([in_full, on_time, otif]) - list_count([recorded_in_full, recorded_on_time, recorded_otif])
        AS INTEGER) AS flags_filled
FROM recorded
