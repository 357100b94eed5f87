SELECT upload_id, feed,
    record['customer_id'] AS customer_id,
    record['customer_name'] AS customer_name,
    record['city'] AS city,
    record['currency'] AS currency,
    record['product_id'] AS product_id,
    record['product_name'] AS product_name,
    record['category'] AS category,
    record['price_inr'] AS price_inr,
    record['price_usd'] AS price_usd,
    record['ontime_target%'] AS ontime_target_pct,
    record['infull_target%'] AS infull_target_pct,
    record['otif_target%'] AS otif_target_pct
FROM upload_records
WHERE feed IN ('customers', 'products', 'targets')
