WITH worked_out AS (
    SELECT *, delivery_qty >= order_qty AS complete, actual_delivery_date <= agreed_delivery_date AS punctual
    FROM hosted_lines
)
SELECT month, flag_name,
    count(*) AS n_lines,
    count(*) FILTER (keyed = computed) AS n_agree,
    count(*) FILTER (keyed > computed) AS n_stored_only,
    count(*) FILTER (keyed < computed) AS n_computed_only,
    count(*) - count(computed) AS n_unknown
FROM (
    SELECT month, 'in_full' AS flag_name, in_full AS keyed, complete AS computed FROM worked_out
    UNION ALL SELECT month, 'on_time', on_time, punctual FROM worked_out
    UNION ALL SELECT month, 'otif', otif, complete AND punctual FROM worked_out
)
GROUP BY ALL
