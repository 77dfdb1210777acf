WITH
po AS (SELECT o.order_id, o.order_approved_at, c.customer_unique_id
       FROM s_market_orders o JOIN s_customers c USING (customer_id)),
people AS (SELECT customer_unique_id, count(*) AS nb_order, count(order_approved_at) AS n_approved,
                  min(order_approved_at) AS first_order_timestamp
           FROM po GROUP BY customer_unique_id)
SELECT p.customer_unique_id, p.nb_order,
       CASE WHEN p.n_approved > 0 THEN p.n_approved END AS nb_order_approved,
       po.order_id AS first_order_id, p.first_order_timestamp
FROM people p
LEFT JOIN po ON po.customer_unique_id = p.customer_unique_id
             AND po.order_approved_at = p.first_order_timestamp
