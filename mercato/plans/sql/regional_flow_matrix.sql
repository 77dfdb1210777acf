SELECT customer_region, seller_region, count(*) AS n_items, count(DISTINCT order_id) AS n_orders,
       sum(price) AS revenue, sum(freight_value) AS freight,
       coalesce(customer_region = seller_region, false) AS intra
FROM {{regional_flows}} rf GROUP BY customer_region, seller_region
