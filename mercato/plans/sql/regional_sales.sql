SELECT i.order_id, i.order_item_id, i.product_id, p.product_category_name, i.seller_id,
       i.shipping_limit_date, i.price, i.freight_value, o.customer_id, o.order_status,
       o.order_purchase_timestamp, c.customer_zip_code_prefix, g.geolocation_state AS abbreviation,
       b.region, last_day(o.order_purchase_timestamp) AS date_truncated
FROM s_order_items i
JOIN s_market_orders o USING (order_id)
LEFT JOIN s_customers c ON c.customer_id = o.customer_id
LEFT JOIN s_geolocation g ON g.geolocation_zip_code_prefix = c.customer_zip_code_prefix
LEFT JOIN s_brazil_states b ON b.abbreviation = g.geolocation_state
LEFT JOIN s_products p ON p.product_id = i.product_id
WHERE o.order_status IS NOT NULL AND o.order_status <> 'canceled'
