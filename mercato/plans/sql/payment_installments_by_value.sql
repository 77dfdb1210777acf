WITH worth AS (SELECT order_id, sum(round(payment_value * 100)) / 100 AS reais FROM s_order_payments GROUP BY order_id)
SELECT CASE WHEN reais < 50 THEN 'under 50' WHEN reais < 100 THEN '50-100' WHEN reais < 200 THEN '100-200'
            WHEN reais < 500 THEN '200-500' WHEN reais < 1000 THEN '500-1000' ELSE '1000+' END AS value_band,
       payment_type, count(DISTINCT order_id) AS n_orders, avg(payment_installments) AS mean_installments
FROM s_order_payments JOIN worth USING (order_id) GROUP BY 1, 2
