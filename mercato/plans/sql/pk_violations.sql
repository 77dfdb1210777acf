WITH v AS (
  SELECT 'brazil_states' AS table_name, [abbreviation] AS key_values, count(*) AS n_rows,
         count(DISTINCT brazil_states) AS n_versions FROM brazil_states GROUP BY abbreviation
  UNION ALL SELECT 'customers', [customer_id], count(*), count(DISTINCT customers) FROM customers GROUP BY customer_id
  UNION ALL SELECT 'sellers', [seller_id], count(*), count(DISTINCT sellers) FROM sellers GROUP BY seller_id
  UNION ALL SELECT 'products', [product_id], count(*), count(DISTINCT products) FROM products GROUP BY product_id
  UNION ALL SELECT 'market_orders', [order_id], count(*), count(DISTINCT market_orders) FROM market_orders GROUP BY order_id
  UNION ALL SELECT 'order_items', [order_id, CAST(order_item_id AS VARCHAR)], count(*), count(DISTINCT order_items)
    FROM order_items GROUP BY order_id, order_item_id
  UNION ALL SELECT 'order_reviews', [review_id, order_id], count(*), count(DISTINCT order_reviews)
    FROM order_reviews GROUP BY review_id, order_id
  UNION ALL SELECT 'order_payments', [order_id, CAST(payment_sequential AS VARCHAR)], count(*), count(DISTINCT order_payments)
    FROM order_payments GROUP BY order_id, payment_sequential
  UNION ALL SELECT 'product_category_name_translation', [product_category_name], count(*),
    count(DISTINCT product_category_name_translation) FROM product_category_name_translation GROUP BY product_category_name)
SELECT * FROM v WHERE n_rows > 1 OR len(list_filter(key_values, lambda x: x IS NULL)) > 0
