-- One row per customer whose usable target rows all agree.
SELECT * FROM (SELECT DISTINCT * FROM usable_targets) QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
