SELECT order_id, n_items, n_payments
FROM (SELECT order_id, count(*) AS n_items FROM s_order_items GROUP BY order_id) i
FULL JOIN (SELECT order_id, count(*) AS n_payments FROM s_order_payments GROUP BY order_id) p
USING (order_id)
