SELECT distance_band, count(*) AS n_orders,
       avg(trunc(epoch(order_delivered_customer_date - order_purchase_timestamp)) / 86400) AS mean_delivery_days,
       count(*) FILTER (order_delivered_customer_date > order_estimated_delivery_date) AS n_late,
       count(*) FILTER (order_delivered_customer_date > order_estimated_delivery_date) / count(*) AS late_share
FROM (SELECT DISTINCT order_id, CASE WHEN distance < 100 THEN '0-100' WHEN distance < 500 THEN '100-500'
        WHEN distance < 1000 THEN '500-1000' WHEN distance >= 1000 THEN '1000+' END AS distance_band
      FROM {{item_details}} d) b JOIN s_market_orders o USING (order_id)
WHERE order_delivered_customer_date IS NOT NULL GROUP BY distance_band
