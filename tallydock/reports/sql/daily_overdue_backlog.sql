SELECT report_date, city,
    count(*) AS overdue_lines,
    coalesce(sum(order_qty), 0)::DECIMAL(28,4) AS overdue_qty,
    count(*) FILTER (report_date - agreed_delivery_date >= 7) AS overdue_7_days
FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS report_date)
JOIN hosted_lines AS l
    ON agreed_delivery_date <= report_date AND coalesce(actual_delivery_date, DATE '9999-12-31') > report_date
LEFT JOIN customers AS c ON c.customer_id::VARCHAR = trim(l.customer_id, ' ')
GROUP BY report_date, city
