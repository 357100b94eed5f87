WITH shown AS (
    SELECT order_id, count(*) AS n, min(coalesce(COLUMNS('on_time|in_full|otif'), false)) AS "lines_\0"
    FROM clean_lines
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT coalesce(shown.order_id, report.order_id) AS order_id, coalesce(n, 0) AS n_lines,
    lines_on_time, lines_in_full, lines_otif,
    on_time AS reported_on_time, in_full AS reported_in_full, otif AS reported_otif,
    CASE WHEN shown.order_id IS NULL THEN 'no_lines'
        WHEN report.order_id IS NULL THEN 'no_report'
        WHEN on_time <> lines_on_time OR in_full <> lines_in_full OR otif <> lines_otif THEN 'differ'
        WHEN on_time = lines_on_time AND in_full = lines_in_full AND otif = lines_otif THEN 'agree'
        ELSE 'incomplete' END AS status
FROM shown
FULL JOIN clean_orders AS report ON report.order_id = shown.order_id
