SELECT customer_unique_id, first_order_id, first_order_timestamp
FROM {{customer_first_order}} f WHERE first_order_id IS NOT NULL
