WITH cells AS (
    SELECT 'stg_fact_order_line' AS table_name, column_name, cell, loaded_at
    FROM (SELECT * FROM stg_fact_order_line UNION ALL BY NAME SELECT NULL AS loaded_at)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (loaded_at))))
    UNION ALL
    SELECT 'stg_fact_aggregate', column_name, cell, loaded_at
    FROM (SELECT * FROM stg_fact_aggregate UNION ALL BY NAME SELECT NULL AS loaded_at)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (loaded_at))))
)
-- The added row without a landing time keeps the columns of an empty table in the result, and is not counted.
SELECT table_name, column_name,
    count(loaded_at) AS n_rows,
    count(loaded_at) - count(cell) AS n_null,
    count(*) FILTER (cell = '') AS n_empty,
    count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS n_padded,
    count(DISTINCT cell) AS n_distinct,
    max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY frequency DESC, cell) AS top_value,
    nullif(max(frequency), 0) AS top_count
FROM (SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS frequency FROM cells)
GROUP BY table_name, column_name
