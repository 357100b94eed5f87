SELECT count(*) AS n_orders,
    nullif(count(*), 0) - count(on_time) AS null_on_time,
    nullif(count(*), 0) - count(in_full) AS null_in_full,
    nullif(count(*), 0) - count(otif) AS null_otif,
    min(order_placement_date) AS first_date,
    max(order_placement_date) AS last_date
FROM clean_orders
