-- The winning report of each order, and how many usable reports it had.
SELECT *, count(*) OVER (PARTITION BY order_id) AS versions
FROM usable_reports
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_placement_date DESC NULLS FIRST, loaded_at DESC, customer_id, on_time, in_full, otif
)
