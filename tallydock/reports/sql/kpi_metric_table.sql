WITH measured AS (
    SELECT month, customer_id,
        unnest(['line_fill_rate', 'on_time_pct', 'otif_pct', 'volume_fill_rate', 'lines_per_order', 'avg_days_late'])
            AS metric,
        unnest([
            count(*) FILTER (in_full), count(*) FILTER (on_time), count(*) FILTER (otif), sum(delivery_qty), count(*),
            sum(greatest(actual_delivery_date - agreed_delivery_date, 0))::BIGINT
        ])::DECIMAL(28,4) AS numerator,
        unnest([
            count(*), count(*), count(*), sum(order_qty), count(DISTINCT order_id),
            count(*) FILTER (actual_delivery_date > agreed_delivery_date)
        ])::DECIMAL(28,4) AS denominator
    FROM clean_lines
    GROUP BY month, customer_id
)
SELECT * EXCLUDE (n, d),
    TRY_CAST((20000 * n + sign(n) * abs(d)) // nullif(2 * d, 0) * 0.0001
        AS DECIMAL(18,4)) AS metric_value
FROM (SELECT *, (numerator * 10000)::HUGEINT AS n, (denominator * 10000)::HUGEINT AS d FROM measured)
