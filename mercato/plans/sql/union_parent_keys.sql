SELECT order_id FROM s_market_orders UNION ALL SELECT order_id FROM s_order_reviews
