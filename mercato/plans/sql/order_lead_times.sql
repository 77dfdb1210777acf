SELECT o.order_id, g.geolocation_state, o.order_purchase_timestamp,
       date_diff('second', o.order_purchase_timestamp, o.order_approved_at) AS approvement_time,
       date_diff('second', o.order_purchase_timestamp, o.order_delivered_carrier_date) AS carrier_deliver_time,
       date_diff('second', o.order_purchase_timestamp, o.order_delivered_customer_date) AS customer_deliver_time,
       date_diff('second', o.order_delivered_customer_date, r.first_review) AS first_review_after_delivery,
       date_diff('second', o.order_estimated_delivery_date, o.order_delivered_customer_date) AS gap_estimated_delivery
FROM s_market_orders o
LEFT JOIN s_customers c USING (customer_id)
LEFT JOIN s_geolocation g ON g.geolocation_zip_code_prefix = c.customer_zip_code_prefix
LEFT JOIN (SELECT order_id, min(review_creation_date) AS first_review FROM s_order_reviews GROUP BY order_id) r
  USING (order_id)
