SELECT i.order_id, i.nb_items, p.nb_payments, i.price
FROM (SELECT order_id, count(*) AS nb_items, sum(price) AS price FROM s_order_items GROUP BY order_id) i
JOIN (SELECT order_id, count(*) AS nb_payments FROM s_order_payments GROUP BY order_id) p USING (order_id)
