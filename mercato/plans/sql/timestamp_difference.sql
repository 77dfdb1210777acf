SELECT order_id, date_diff('second', order_purchase_timestamp, order_delivered_customer_date) AS seconds
FROM s_market_orders
