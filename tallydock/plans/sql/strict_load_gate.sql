SELECT loaded_at::DATE AS load_date,
    count(*) AS staged_rows,
    count(*) FILTER (verdict = 'dropped') AS dropped_rows,
    count(*) FILTER (verdict = 'rejected') AS unreadable_rows,
    unreadable_rows = 0 AS passed,
    CASE WHEN passed THEN staged_rows - dropped_rows ELSE 0 END AS published_rows
FROM judged_lines
GROUP BY load_date
