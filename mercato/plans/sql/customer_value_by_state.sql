SELECT g.geolocation_state, count(DISTINCT c.customer_unique_id) AS n_people, count(*) AS n_orders,
       coalesce(sum(i.spend), 0) AS revenue,
       coalesce(sum(i.spend), 0) / count(DISTINCT c.customer_unique_id) AS spend_per_person
FROM s_market_orders o
JOIN s_customers c USING (customer_id)
LEFT JOIN s_geolocation g ON g.geolocation_zip_code_prefix = c.customer_zip_code_prefix
LEFT JOIN (SELECT order_id, sum(price) AS spend FROM s_order_items GROUP BY order_id) i USING (order_id)
GROUP BY g.geolocation_state
