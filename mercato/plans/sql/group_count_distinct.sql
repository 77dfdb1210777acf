SELECT product_id, count(DISTINCT order_id) AS n_orders FROM s_order_items GROUP BY product_id
