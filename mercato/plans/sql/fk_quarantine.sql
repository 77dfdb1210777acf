SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       failed_key IS NULL AS accepted, failed_key FROM (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
         CASE WHEN order_id IS NULL OR order_id NOT IN (SELECT order_id FROM market_orders) THEN 'order_id'
              WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products) THEN 'product_id'
              WHEN seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM sellers) THEN 'seller_id'
         END AS failed_key
  FROM order_items)
