-- One row per customer whose usable rows all agree.
SELECT * FROM (SELECT DISTINCT * FROM usable_customers) QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
