SELECT * FROM hosted_kpis
