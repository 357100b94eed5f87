SELECT order_line_id, product_id, product_name, category FROM hosted_lines JOIN products USING (product_id)
