SELECT * EXCLUDE (month) FROM hosted_lines
