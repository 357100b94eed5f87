WITH RECURSIVE daily AS MATERIALIZED (
    SELECT t.customer_id, order_placement_date AS placed, count(*) AS n,
        (otif_target - 0.05) * count(*) - count(*) FILTER (otif) AS deficit,
        row_number() OVER (PARTITION BY t.customer_id ORDER BY order_placement_date) AS step
    FROM clean_lines AS l
    JOIN targets AS t ON t.customer_id = trim(l.customer_id, ' ')
    WHERE order_placement_date IS NOT NULL AND otif_target IS NOT NULL
    GROUP BY t.customer_id, otif_target, order_placement_date
), chart (customer_id, step, placed, score, since_date, run_lines) AS (
    SELECT customer_id, step, placed, deficit::DECIMAL(38,6), placed, n FROM daily WHERE step = 1
    UNION ALL
    SELECT d.customer_id, d.step, d.placed,
        deficit + CASE WHEN score > 0 AND score < 10 THEN score ELSE 0 END,
        CASE WHEN score > 0 AND score < 10 THEN since_date ELSE d.placed END,
        n + CASE WHEN score > 0 AND score < 10 THEN run_lines ELSE 0 END
    FROM chart
    JOIN daily AS d ON d.customer_id = chart.customer_id AND d.step = chart.step + 1
)
SELECT customer_id, placed AS alarm_date, TRY_CAST(score AS DECIMAL(18,6)) AS score, since_date, run_lines
FROM chart
WHERE chart.score >= 10
