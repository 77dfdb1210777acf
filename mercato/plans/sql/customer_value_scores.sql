WITH spend AS (
  SELECT order_id, CAST(sum(round(price * 100)) AS BIGINT) AS cents FROM s_order_items GROUP BY order_id),
people AS (
  SELECT c.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase,
         count(*) AS nb_order, CAST(coalesce(sum(s.cents), 0) AS BIGINT) AS spend_cents
  FROM s_market_orders o JOIN s_customers c USING (customer_id) LEFT JOIN spend s USING (order_id)
  WHERE o.order_status IS NOT NULL AND o.order_status <> 'canceled'
  GROUP BY c.customer_unique_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY nb_order) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM people
