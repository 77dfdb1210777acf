WITH w AS (
  SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, max(octet_length(encode(geolocation_city))) AS max_bytes FROM geolocation
  UNION ALL SELECT 'geolocation', 'geolocation_state', max(octet_length(encode(geolocation_state))) FROM geolocation
  UNION ALL SELECT 'brazil_states', 'abbreviation', max(octet_length(encode(abbreviation))) FROM brazil_states
  UNION ALL SELECT 'brazil_states', 'state', max(octet_length(encode(state))) FROM brazil_states
  UNION ALL SELECT 'brazil_states', 'capitol_city', max(octet_length(encode(capitol_city))) FROM brazil_states
  UNION ALL SELECT 'brazil_states', 'region', max(octet_length(encode(region))) FROM brazil_states
  UNION ALL SELECT 'customers', 'customer_id', max(octet_length(encode(customer_id))) FROM customers
  UNION ALL SELECT 'customers', 'customer_unique_id', max(octet_length(encode(customer_unique_id))) FROM customers
  UNION ALL SELECT 'customers', 'customer_city', max(octet_length(encode(customer_city))) FROM customers
  UNION ALL SELECT 'customers', 'customer_state', max(octet_length(encode(customer_state))) FROM customers
  UNION ALL SELECT 'sellers', 'seller_id', max(octet_length(encode(seller_id))) FROM sellers
  UNION ALL SELECT 'sellers', 'seller_city', max(octet_length(encode(seller_city))) FROM sellers
  UNION ALL SELECT 'sellers', 'seller_state', max(octet_length(encode(seller_state))) FROM sellers
  UNION ALL SELECT 'products', 'product_id', max(octet_length(encode(product_id))) FROM products
  UNION ALL SELECT 'products', 'product_category_name', max(octet_length(encode(product_category_name))) FROM products
  UNION ALL SELECT 'market_orders', 'order_id', max(octet_length(encode(order_id))) FROM market_orders
  UNION ALL SELECT 'market_orders', 'customer_id', max(octet_length(encode(customer_id))) FROM market_orders
  UNION ALL SELECT 'market_orders', 'order_status', max(octet_length(encode(order_status))) FROM market_orders
  UNION ALL SELECT 'order_items', 'order_id', max(octet_length(encode(order_id))) FROM order_items
  UNION ALL SELECT 'order_items', 'product_id', max(octet_length(encode(product_id))) FROM order_items
  UNION ALL SELECT 'order_items', 'seller_id', max(octet_length(encode(seller_id))) FROM order_items
  UNION ALL SELECT 'order_reviews', 'review_id', max(octet_length(encode(review_id))) FROM order_reviews
  UNION ALL SELECT 'order_reviews', 'order_id', max(octet_length(encode(order_id))) FROM order_reviews
  UNION ALL SELECT 'order_reviews', 'review_comment_title', max(octet_length(encode(review_comment_title))) FROM order_reviews
  UNION ALL SELECT 'order_reviews', 'review_comment_message', max(octet_length(encode(review_comment_message))) FROM order_reviews
  UNION ALL SELECT 'order_payments', 'order_id', max(octet_length(encode(order_id))) FROM order_payments
  UNION ALL SELECT 'order_payments', 'payment_type', max(octet_length(encode(payment_type))) FROM order_payments
  UNION ALL SELECT 'product_category_name_translation', 'product_category_name', max(octet_length(encode(product_category_name))) FROM product_category_name_translation
  UNION ALL SELECT 'product_category_name_translation', 'product_category_name_english', max(octet_length(encode(product_category_name_english))) FROM product_category_name_translation
  UNION ALL SELECT 'product_category_name_translation', 'product_category_name_french', max(octet_length(encode(product_category_name_french))) FROM product_category_name_translation)
SELECT table_name, column_name, CAST(max_bytes AS BIGINT) AS max_bytes FROM w WHERE max_bytes IS NOT NULL
