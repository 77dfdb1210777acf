SELECT seller_id, count(*) AS n_orders, count(*) FILTER (WHERE late) AS n_late,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM (SELECT DISTINCT i.seller_id, i.order_id,
             o.order_delivered_customer_date > o.order_estimated_delivery_date AS late
      FROM s_order_items i JOIN s_market_orders o USING (order_id)
      WHERE o.order_delivered_customer_date IS NOT NULL)
GROUP BY seller_id
