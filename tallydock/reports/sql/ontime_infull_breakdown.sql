SELECT month, customer_id,
    count(*) AS total_order_lines,
    count(*) FILTER (on_time AND in_full) AS both_met,
    count(*) FILTER (on_time AND NOT in_full) AS only_on_time,
    count(*) FILTER (on_time IS NOT TRUE AND in_full) AS only_in_full,
    count(*) FILTER (on_time IS NOT TRUE AND NOT in_full) AS neither_met
FROM clean_lines
GROUP BY ALL
