SELECT month, city,
    count(*) AS delivered_lines,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay = 0) AS on_the_day,
    count(*) FILTER (delay = 1) AS late_1,
    count(*) FILTER (delay BETWEEN 2 AND 3) AS late_2_3,
    count(*) FILTER (delay > 3) AS late_4_plus,
    list_sort(list(delay))[(50 * count(*) + 99) // 100] AS p50_delay,
    list_sort(list(delay))[(90 * count(*) + 99) // 100] AS p90_delay,
    list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_delay,
    max(delay) AS max_delay
FROM (SELECT *, (actual_delivery_date - agreed_delivery_date)::INTEGER AS delay FROM clean_lines) AS l
LEFT JOIN customers AS c ON c.customer_id::VARCHAR = trim(l.customer_id, ' ')
WHERE delay IS NOT NULL
GROUP BY month, city
