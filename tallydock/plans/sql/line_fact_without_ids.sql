-- Which line gets which id is open, so the ids are left out.
SELECT * EXCLUDE (loaded_at, month) FROM clean_lines
