-- The summary without its sentence.
WITH months AS (
    SELECT month, count(*) AS customers,
        count(*) FILTER (meet_on_time) AS meeting_on_time,
        count(*) FILTER (meet_in_full) AS meeting_in_full,
        count(*) FILTER (meet_otif) AS meeting_otif,
        sum(n)::BIGINT AS total_order_lines,
        CAST((20000 * sum(n_otif) + sum(n)) // (2 * sum(n)) * 0.0001 AS DECIMAL(10,4)) AS otif_pct
    FROM (SELECT *, total_order_lines AS n FROM standings)
    WHERE month IS NOT NULL
    GROUP BY month
), worst AS (
    SELECT month, customer_id AS worst_customer_id, customer_name AS worst_customer_name, otif_pct AS worst_otif_pct
    FROM standings
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month ORDER BY otif_pct, total_order_lines DESC, customer_id) = 1
)
SELECT * FROM months LEFT JOIN worst USING (month)
