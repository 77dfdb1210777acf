SELECT c.customer_unique_id, count(*) AS nb_order,
       CAST(coalesce(sum(i.n), 0) AS BIGINT) AS total_product, sum(i.spend) AS total_sum
FROM s_market_orders o
JOIN s_customers c USING (customer_id)
LEFT JOIN (SELECT order_id, count(*) AS n, sum(price) AS spend FROM s_order_items GROUP BY order_id) i
  USING (order_id)
GROUP BY c.customer_unique_id
