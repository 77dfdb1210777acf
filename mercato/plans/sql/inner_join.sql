SELECT i.order_id, i.order_item_id, i.product_id, p.product_category_name
FROM s_order_items i JOIN s_products p USING (product_id)
