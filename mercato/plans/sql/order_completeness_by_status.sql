SELECT order_status, count(*) AS n_orders,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM s_order_items)) AS n_without_items,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM s_order_payments)) AS n_without_payments,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM s_order_reviews)) AS n_without_reviews
FROM s_market_orders GROUP BY order_status
