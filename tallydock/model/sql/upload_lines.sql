-- The non-empty lines of every upload, numbered from the header. Fields are null when the quoting is broken.
SELECT upload_id, line_number,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END, '')
        FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),')
    ] END AS fields
FROM (
    SELECT upload_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM (
        SELECT upload_id,
            [l FOR l IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') IF l <> ''] AS lines
        FROM csv_uploads
    )
)
