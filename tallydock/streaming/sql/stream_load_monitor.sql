SELECT time_bucket(INTERVAL 15 MINUTES, loaded_at) AS slot_start,
    count(*) AS landed_rows,
    count(*) FILTER (verdict = 'dropped') AS dropped_rows,
    count(*) FILTER (verdict = 'rejected') AS rejected_rows,
    count(*) FILTER (verdict = 'clean') AS clean_rows,
    count(*) FILTER (verdict = 'clean' AND loaded_at::DATE - try_strptime(actual_delivery_date, '%d-%m-%Y')::DATE > 7)
        AS stale_rows
FROM judged_lines
GROUP BY slot_start
