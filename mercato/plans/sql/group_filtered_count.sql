SELECT c.customer_unique_id, count(*) AS n_orders,
       sum(CASE WHEN o.order_approved_at IS NOT NULL THEN 1 END) AS n_approved
FROM s_market_orders o JOIN s_customers c USING (customer_id)
GROUP BY c.customer_unique_id
