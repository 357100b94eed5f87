-- One row per product whose usable rows all agree.
SELECT * FROM (SELECT DISTINCT * FROM usable_products) QUALIFY count(*) OVER (PARTITION BY product_id) = 1
