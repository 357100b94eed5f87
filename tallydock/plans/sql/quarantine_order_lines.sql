SELECT * EXCLUDE (verdict) FROM judged_lines WHERE verdict = 'rejected'
