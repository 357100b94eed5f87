SELECT * EXCLUDE (loaded_at, versions) FROM clean_orders
