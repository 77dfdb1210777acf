WITH bought AS (
  SELECT DISTINCT c.customer_unique_id AS person, i.product_id
  FROM s_order_items i JOIN s_market_orders o USING (order_id) JOIN s_customers c USING (customer_id)
  WHERE o.order_status IS NOT NULL AND o.order_status <> 'canceled'),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id)
SELECT product_a, product_b, n_people,
       n_people * (SELECT count(DISTINCT person) FROM bought)::DOUBLE / (a.n * b.n) AS lift
FROM (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS n_people
      FROM bought x JOIN bought y ON x.person = y.person AND x.product_id < y.product_id
      GROUP BY ALL) p
JOIN buyers a ON a.product_id = product_a JOIN buyers b ON b.product_id = product_b
