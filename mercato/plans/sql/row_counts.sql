SELECT 'geolocation' AS table_name, count(*) AS n_rows FROM geolocation
UNION ALL SELECT 'brazil_states', count(*) FROM brazil_states
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'sellers', count(*) FROM sellers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'market_orders', count(*) FROM market_orders
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews
UNION ALL SELECT 'order_payments', count(*) FROM order_payments
UNION ALL SELECT 'product_category_name_translation', count(*) FROM product_category_name_translation
UNION ALL SELECT 'category_updates', count(*) FROM category_updates
UNION ALL SELECT 'translation_glossary', count(*) FROM translation_glossary
