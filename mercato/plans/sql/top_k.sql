SELECT * FROM s_order_items ORDER BY price DESC, order_id, order_item_id LIMIT 10
