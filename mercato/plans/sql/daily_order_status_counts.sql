SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, order_status, count(*) AS n_orders,
       count(order_approved_at) AS n_approved, count(order_delivered_customer_date) AS n_delivered
FROM s_market_orders GROUP BY 1, 2
