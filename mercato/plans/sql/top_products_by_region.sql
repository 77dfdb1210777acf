SELECT product_id, region, volume, commandes, chiffre_aff FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY chiffre_aff DESC, product_id) AS rn
  FROM (SELECT region, product_id, count(*) AS volume, count(DISTINCT order_id) AS commandes,
               sum(price) AS chiffre_aff
        FROM {{regional_sales}} rs WHERE region IS NOT NULL GROUP BY region, product_id))
WHERE rn <= 10
ORDER BY region, chiffre_aff DESC, product_id
