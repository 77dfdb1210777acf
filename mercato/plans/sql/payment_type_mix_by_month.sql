SELECT last_day(o.order_purchase_timestamp) AS date_truncated, p.payment_type,
       count(*) AS n_payments, sum(p.payment_value) AS total_value,
       count(DISTINCT p.order_id) AS n_orders, avg(p.payment_installments) AS mean_installments
FROM s_order_payments p JOIN s_market_orders o USING (order_id)
GROUP BY 1, 2
