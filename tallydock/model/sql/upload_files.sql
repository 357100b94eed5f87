-- Every upload with its header, the feed that header belongs to, and its status.
SELECT upload.*,
    [translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR name IN head.fields] AS header,
    CASE list_sort(header)
        WHEN list_sort(['order_id', 'customer_id', 'product_id', 'order_placement_date', 'agreed_delivery_date',
            'actual_delivery_date', 'order_qty', 'delivery_qty']) THEN 'order_lines'
        WHEN list_sort(['order_id', 'customer_id', 'order_placement_date', 'on_time', 'in_full', 'otif']) THEN 'orders'
        WHEN list_sort(['customer_id', 'customer_name', 'city', 'currency']) THEN 'customers'
        WHEN list_sort(['product_name', 'product_id', 'category', 'price_inr', 'price_usd']) THEN 'products'
        WHEN list_sort(['customer_id', 'ontime_target%', 'infull_target%', 'otif_target%']) THEN 'targets'
    END AS header_feed,
    CASE WHEN head.upload_id IS NULL THEN 'empty'
        WHEN header_feed = feed THEN 'accepted' ELSE 'bad_header' END AS status
FROM csv_uploads AS upload
LEFT JOIN upload_lines AS head ON head.upload_id = upload.upload_id AND head.line_number = 1
