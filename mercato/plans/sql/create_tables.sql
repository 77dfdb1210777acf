SELECT * FROM (VALUES ('brazil_states', 10, 0), ('geolocation', 5, 0), ('customers', 5, 0),
  ('sellers', 4, 0), ('products', 9, 0), ('market_orders', 8, 0), ('order_items', 7, 0),
  ('order_reviews', 7, 0), ('order_payments', 5, 0), ('product_category_name_translation', 2, 0))
  t(table_name, n_columns, n_rows)
