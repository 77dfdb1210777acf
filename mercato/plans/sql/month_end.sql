SELECT order_id, last_day(order_purchase_timestamp) AS date_truncated FROM s_market_orders
