SELECT region, count(*) AS n_items, sum(price) AS revenue, sum(freight_value) AS freight,
       CASE WHEN sum(price) <> 0 THEN sum(freight_value) / sum(price) END AS freight_share
FROM {{regional_sales}} rs GROUP BY region
