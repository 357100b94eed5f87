-- As of the default reporting date.
SELECT * FROM hosted_kpis WHERE month = DATE '2025-12-01'
