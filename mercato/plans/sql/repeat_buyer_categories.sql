WITH bought AS (
  SELECT c.customer_unique_id AS person, o.order_id, o.order_purchase_timestamp AS at, p.product_category_name
  FROM s_order_items i JOIN s_market_orders o USING (order_id) JOIN s_customers c USING (customer_id)
  LEFT JOIN s_products p USING (product_id)
  WHERE o.order_status IS NOT NULL AND o.order_status <> 'canceled'),
per_person AS (
  SELECT b.product_category_name, b.person, max(CASE WHEN n.person IS NULL THEN 0 ELSE 1 END) AS again
  FROM bought b LEFT JOIN bought n ON n.person = b.person AND n.at > b.at AND n.at <= b.at + INTERVAL 2160 HOUR
  GROUP BY ALL)
SELECT product_category_name, count(*) AS n_buyers, sum(again) AS n_repeat, sum(again) / count(*) AS repeat_share
FROM per_person GROUP BY product_category_name
