WITH sales AS (SELECT * FROM {{regional_sales}} x),
moments AS (
  SELECT product_id, order_purchase_timestamp AS ts, max(price) AS top FROM sales GROUP BY ALL),
chain AS (
  SELECT product_id, ts, lag(ts) OVER w AS previous_sale, lag(top) OVER w AS previous_price
  FROM moments WINDOW w AS (PARTITION BY product_id ORDER BY ts))
SELECT s.order_id, s.order_item_id, s.product_id, s.price, c.previous_sale, c.previous_price,
       CAST(round(s.price * 100) - round(c.previous_price * 100) AS BIGINT) AS change_cents
FROM sales s JOIN chain c ON c.product_id = s.product_id AND c.ts = s.order_purchase_timestamp
