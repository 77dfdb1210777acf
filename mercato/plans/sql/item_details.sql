WITH
places AS (SELECT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
           FROM s_geolocation),
d AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price,
         i.freight_value, p.product_category_name, s.seller_zip_code_prefix,
         sp.lat AS seller_lat, sp.lng AS seller_lng, c.customer_zip_code_prefix,
         cp.lat AS customer_lat, cp.lng AS customer_lng, r.score_moy
  FROM s_order_items i
  LEFT JOIN s_products p USING (product_id)
  LEFT JOIN s_sellers s USING (seller_id)
  LEFT JOIN places sp ON sp.zip = s.seller_zip_code_prefix
  LEFT JOIN s_market_orders o USING (order_id)
  LEFT JOIN s_customers c ON c.customer_id = o.customer_id
  LEFT JOIN places cp ON cp.zip = c.customer_zip_code_prefix
  LEFT JOIN (SELECT order_id, avg(review_score) AS score_moy FROM s_order_reviews GROUP BY order_id) r
    USING (order_id)),
h AS (
  SELECT *, pow(sin((customer_lat - seller_lat) * 0.01745329252 / 2), 2)
            + cos(seller_lat * 0.01745329252) * cos(customer_lat * 0.01745329252)
              * pow(sin((customer_lng - seller_lng) * 0.01745329252 / 2), 2) AS a0
  FROM d)
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       product_category_name, seller_zip_code_prefix, seller_lat, seller_lng,
       customer_zip_code_prefix, customer_lat, customer_lng,
       6371000 * 2 * atan2(sqrt(CASE WHEN a0 > 1 THEN 1 ELSE a0 END),
                           sqrt(1 - CASE WHEN a0 > 1 THEN 1 ELSE a0 END)) / 1000 AS distance,
       score_moy
FROM h
