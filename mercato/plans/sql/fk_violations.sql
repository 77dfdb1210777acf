WITH fk AS (
  SELECT 'geolocation' AS child_table, 'geolocation_state' AS child_column, geolocation_state AS value
    FROM geolocation WHERE geolocation_state NOT IN (SELECT abbreviation FROM brazil_states)
  UNION ALL SELECT 'customers', 'customer_zip_code_prefix', CAST(customer_zip_code_prefix AS VARCHAR) FROM customers
    WHERE customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation)
  UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', CAST(seller_zip_code_prefix AS VARCHAR) FROM sellers
    WHERE seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation)
  UNION ALL SELECT 'market_orders', 'customer_id', customer_id FROM market_orders
    WHERE customer_id NOT IN (SELECT customer_id FROM customers)
  UNION ALL SELECT 'order_items', 'order_id', order_id FROM order_items
    WHERE order_id NOT IN (SELECT order_id FROM market_orders)
  UNION ALL SELECT 'order_items', 'product_id', product_id FROM order_items
    WHERE product_id NOT IN (SELECT product_id FROM products)
  UNION ALL SELECT 'order_items', 'seller_id', seller_id FROM order_items
    WHERE seller_id NOT IN (SELECT seller_id FROM sellers)
  UNION ALL SELECT 'order_reviews', 'order_id', order_id FROM order_reviews
    WHERE order_id NOT IN (SELECT order_id FROM market_orders)
  UNION ALL SELECT 'order_payments', 'order_id', order_id FROM order_payments
    WHERE order_id NOT IN (SELECT order_id FROM market_orders))
SELECT child_table, child_column, value, count(*) AS n_rows FROM fk WHERE value IS NOT NULL
GROUP BY ALL
