SELECT region, date_truncated, count(*) AS n_items, count(DISTINCT order_id) AS n_orders,
       sum(price) AS revenue, sum(freight_value) AS freight
FROM {{regional_sales}} rs GROUP BY region, date_truncated
