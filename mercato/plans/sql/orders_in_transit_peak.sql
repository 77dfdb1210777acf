WITH sent AS (
  SELECT DISTINCT g.geolocation_state AS seller_state, o.order_id,
         o.order_delivered_carrier_date AS a, o.order_delivered_customer_date AS b
  FROM s_order_items i JOIN s_market_orders o USING (order_id)
  LEFT JOIN s_sellers s ON s.seller_id = i.seller_id
  LEFT JOIN s_geolocation g ON g.geolocation_zip_code_prefix = s.seller_zip_code_prefix
  WHERE o.order_delivered_carrier_date < o.order_delivered_customer_date),
levels AS (
  SELECT x.seller_state, x.a AS moment, count(*) AS n
  FROM (SELECT DISTINCT seller_state, a FROM sent) x
  JOIN sent y ON x.seller_state IS NOT DISTINCT FROM y.seller_state AND y.a <= x.a AND x.a < y.b
  GROUP BY ALL)
SELECT seller_state, n AS peak_orders, moment AS peak_start FROM levels
QUALIFY row_number() OVER (PARTITION BY seller_state ORDER BY n DESC, moment) = 1
